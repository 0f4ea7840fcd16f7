import mmap
import pickle
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest

from quayside.llm.tokens import WordTokenizer
from quayside.llm.words import Words
from tests.llm.corpus import generate_text

PROC_STATM_PATH = Path("/proc/self/statm")


def resident_megabytes_after_each_task(tasks):
    pickled_tokenizer = pickle.dumps(WordTokenizer())
    words = Words.of(pa.array([generate_text(0, 100_000)]))
    rss_mb = []
    for _ in range(tasks):
        pickle.loads(pickled_tokenizer).count(words)
        rss_mb.append(
            int(PROC_STATM_PATH.read_text().split()[1]) * mmap.PAGESIZE / 2**20
        )
    return rss_mb


@pytest.mark.skipif(
    not PROC_STATM_PATH.exists(), reason="the system does not report resident memory"
)
def test_worker_does_not_leak_memory_across_tasks():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_mb = pool.submit(resident_megabytes_after_each_task, 25).result()
    assert min(rss_mb[-5:]) - max(rss_mb[:5]) < 20
