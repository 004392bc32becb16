"""End-to-end pipelines that run a warehouse domain layer by layer to produce a daily summary."""
