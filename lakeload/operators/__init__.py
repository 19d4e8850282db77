"""DataFrame operators the loader is built from: cleaning, classification,
load strategies, data-quality gates and history views."""
