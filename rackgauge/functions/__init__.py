"""Column expressions and numeric kernels used by the operators."""
