"""DataFrame transformations: job steps and general-purpose operators that handle data skew."""
