"""Tree-based price models: training, tuning, persistence, scoring and reporting."""
