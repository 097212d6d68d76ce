"""Plans: the warehouse models and the load, rebuild and run pipelines built from them."""
