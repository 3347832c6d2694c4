"""saltveil: privacy-safe shop analytics on Spark.

Load raw shop tables under their constraints, keep a private salt vault,
publish a curated layer of salted pseudonyms and lengths, audit it, and
answer order questions on it, all as DataFrame jobs.
"""
