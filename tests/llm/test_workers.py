"""The passage search uses one Python worker per core, since each extra worker costs memory."""

import gc
import random
import re

from cartlake.llm import runtime
from cartlake.llm.passages import remove_repeated_passages
from tests.llm.support import make_documents_df, generate_words, collect_records


def count_python_workers_per_task(plan):
    """Return the maximum number of chained Python operators with no shuffle between them."""
    stack, max_workers = [(-1, 0)], 0
    for indent, operator in re.findall(r"^([ :+-]*)(\w+)", plan, re.MULTILINE):
        stack = [ancestor for ancestor in stack if ancestor[0] < len(indent)]
        workers = 0 if "Exchange" in operator else stack[-1][1] + ("Arrow" in operator)
        stack.append((len(indent), workers))
        max_workers = max(max_workers, workers)
    return max_workers


def test_passage_search_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    original_materialize = runtime.materialize

    def explain_and_materialize(df, path):
        df.explain()
        return original_materialize(df, path)

    monkeypatch.setattr(runtime, "materialize", explain_and_materialize)
    words = generate_words(random.Random(10), 84)
    texts = [
        " ".join([*words[:80], f"x{copy}", f"y{copy}", *words[80:]])
        for copy in range(30)
    ]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    )
    deduplicated_df.explain()
    assert count_python_workers_per_task(capsys.readouterr().out) == 1
    assert (
        sorted(row["n_removed"] for row in collect_records(deduplicated_df))
        == [0] + [86] * 29
    )


def test_workers_exclude_loaded_modules_from_gc(spark):
    def count_frozen_objects(batch):
        yield {"objects": [gc.get_freeze_count()]}

    rows = collect_records(
        runtime.map_batches(spark.range(1), count_frozen_objects, "objects bigint")
    )
    assert rows[0]["objects"] > 10_000
