"""Tests that tasks release their memory, since Python workers are reused across tasks. All texts are synthetic."""

import gc
import subprocess
import sys
import weakref
from pathlib import Path

import pyarrow as pa

from areajoin.llm.bpe import tokenizer_file
from areajoin.llm.queries import VOCABULARY_FILE
from areajoin.llm.shingles import shingle_sets, iter_shingle_chunks
from areajoin.llm.vocabulary import Vocabulary

# Run in a subprocess, since reusing memory freed by earlier tests would mask what the task retains.
WORKER_SCRIPT = """
import re
import pyarrow as pa
from areajoin.llm.jaccard import _describe_sets
from areajoin.llm.shingles import over_sets

def kilobytes_after(batch):
    assert sum(map(len, over_sets(_describe_sets, 5)([batch]))) == len(batch)
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1])

texts = [" ".join(f"w{doc * word % 9973}" for word in range(500)) for doc in range(3000)]
batch = pa.record_batch({"doc_id": range(3000), "text": texts})
idle = kilobytes_after(batch[:1])
print(kilobytes_after(batch) - idle)
"""


def test_shingling_task_releases_memory():
    retained_kb = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=Path(__file__).parents[2]
    )
    assert int(retained_kb) < 12 * 1024


def test_chunked_shingling_matches_unchunked():
    texts = pa.array(
        [" ".join(f"w{doc * word % 997}" for word in range(doc)) for doc in range(1000)]
    )
    [(doc_ids, sets)] = iter_shingle_chunks(
        [pa.record_batch({"doc_id": range(1000), "text": texts})], 5
    )
    assert doc_ids.tolist() == list(range(1000))
    assert [hashes.tolist() for hashes in sets] == [
        hashes.tolist() for hashes in shingle_sets(texts, 5)
    ]


def test_vocabulary_is_freed_without_cyclic_gc():
    vocabulary = Vocabulary(tokenizer_file(VOCABULARY_FILE).read_text(encoding="utf-8"))
    vocabulary.encode(pa.array(["a few words"]))
    vocabulary_ref = weakref.ref(vocabulary)
    gc.disable()
    try:
        del vocabulary
        assert vocabulary_ref() is None
    finally:
        gc.enable()
