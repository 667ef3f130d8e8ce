"""Benchmark items that begin with one prompt. All texts are made up for the test."""

import time

import pyarrow as pa

from gamepulse.llm import decontamination


def test_a_prompt_shared_by_all_is_matched_once():
    prompt = "answer the following question about the text with one of these four letters"
    items = [f"{prompt} item{i} asks for thing{i} number{i} and nothing else" for i in range(2000)]
    docs = [f"before{i} {prompt} doc{i} goes on" if i % 2 else f"{items[i]} after{i}" for i in range(2000)]
    start = time.monotonic()
    benchmark = decontamination.Benchmark(pa.table({"item_id": range(2000), "text": items}), 10, 5)
    n, places, found = decontamination._search(pa.RecordBatch.from_pydict({"text": docs}), benchmark)
    assert time.monotonic() - start < 20
    for i in range(2000):
        assert sorted(found[i]) == list(range(2000))
        assert places[i] == (list(range(1, 14)) if i % 2 else list(range(len(items[i].split()))))
        assert n[i] == len(docs[i].split())
