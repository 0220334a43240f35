"""Storage-independent DataFrame operators and fitted models."""
