"""End-to-end runs of the model: staging, refined build and incremental loads."""
