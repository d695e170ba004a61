"""Jobs of (spark, store location): read a store, run operators, and for the refresh write back."""
