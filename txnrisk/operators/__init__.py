"""DataFrame transformations for cleaning, features, audits and fraud analysis."""
