"""Models that impute missing catalogue values and explain prices."""
