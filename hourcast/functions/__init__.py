"""Column expressions shared by batch, streaming and scoring jobs."""
