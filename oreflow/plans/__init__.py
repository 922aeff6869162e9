"""Pipeline jobs that orchestrate sources, operators and storage, validate each stage, and log every outcome."""
