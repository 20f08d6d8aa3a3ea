"""The film analyses, composed from ``functions`` and ``operators``."""
