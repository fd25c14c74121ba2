"""Domain-independent DataFrame operators. Each handles data skew from hot keys."""
