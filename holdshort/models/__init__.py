"""Binary classifiers built on MLlib gradient-boosted trees, for any table with dates and labels."""
