"""Ready-to-run jobs: each reads the four stored tables under a root folder and returns a DataFrame."""
