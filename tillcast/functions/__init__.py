"""Column expression helpers that neither take DataFrames nor trigger shuffles themselves."""
