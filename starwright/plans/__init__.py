"""Multi-step loads over a warehouse folder: bootstrap, refresh, publish, analyses."""
