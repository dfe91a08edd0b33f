"""Multi-step pipelines: cleaning the home-park history and loading the fact table."""
