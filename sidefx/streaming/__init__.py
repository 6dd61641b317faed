"""Structured Streaming jobs: continuous ingest, running counts and request serving.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off. Sinks that write through foreachBatch append by key, which
makes a replayed micro-batch add nothing twice.
"""
