"""Domain-agnostic DataFrame operators that avoid data skew from hot keys."""
