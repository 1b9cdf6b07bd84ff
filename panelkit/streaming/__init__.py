"""Continuous versions of the ingest, revision and growth jobs (Structured Streaming).

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off.  Append-only outputs use Spark's file sink, whose commit
log makes each micro-batch land exactly once; tables that are replaced as
the stream advances are written as numbered versions from `foreachBatch`,
keyed by the batch id, so a replayed batch cannot apply twice.
"""
