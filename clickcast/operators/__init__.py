"""DataFrame operators: cleaning, sampling, codes, metrics, quality checks, sketches and models."""
