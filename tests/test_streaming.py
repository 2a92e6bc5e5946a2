"""Streaming jobs against the batch tables they must end up equal to."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests import compare
from verba import jobs
from verba.streaming import expenses as stream


def _split_landing(src_dir, dest_dir, parts, seed):
    """Writes the expense landing rows as several files in shuffled order."""
    table = pq.read_table(f"{src_dir}/ceap_pages.parquet")
    rows = table.to_pylist()
    random.Random(seed).shuffle(rows)
    folder = os.path.join(dest_dir, "ceap_pages.parquet")
    os.makedirs(folder)
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _rows(df):
    return compare.multiset([tuple(r) for r in df.collect()])


def test_stream_in_any_order_equals_batch_and_resumes(spark, sf001, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    source = _split_landing(sf001, landing, parts=6, seed=5)
    out = os.path.join(workdir, "stream")
    stream.run_expense_stream(spark, source, out, max_files_per_batch=2)
    batch = jobs.silver_expenses(spark, sf001)
    assert _rows(stream.current_expenses(spark, out)) == _rows(batch)
    assert _rows(stream.current_totals(spark, out)) == _rows(jobs.monthly_spending(spark, sf001))
    # A rerun finds every file committed and changes nothing.
    stream.run_expense_stream(spark, source, out, max_files_per_batch=2)
    assert _rows(stream.current_totals(spark, out)) == _rows(jobs.monthly_spending(spark, sf001))


def test_worklist_stream_equals_unenriched_suppliers(spark, sf001, workdir):
    out = os.path.join(workdir, "stream")
    got = jobs.stream_supplier_worklist(spark, sf001, out)
    want = jobs.enrich_suppliers(spark, sf001).where("not enriched").select("cnpj")
    assert _rows(got) == _rows(want) == _rows(spark.read.parquet(f"{out}/worklist"))
