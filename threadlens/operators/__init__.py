"""Building blocks that take DataFrames and return DataFrames or small fitted models."""
