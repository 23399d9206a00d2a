"""Command-line entry point for the training-data queries: ``python -m cartlake.llm``."""

from cartlake.cli import main
from cartlake.llm import queries

QUERIES = (
    queries.url_verdicts,
    queries.main_texts,
    queries.document_quality,
    queries.toxicity_scores,
    queries.language_scores,
    queries.similar_documents,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.source_mix,
)

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
