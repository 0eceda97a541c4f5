"""The airport-operations pipeline, composed from tarmac's operators."""
