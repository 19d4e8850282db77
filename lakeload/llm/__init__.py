"""Operators that prepare text for language-model training.

Each module holds one operator as a function of DataFrames. `jobs` applies them to a
folder of tables. Python code inside tasks reads Arrow string buffers with numpy, so no
Python object is made per word or character.
"""
