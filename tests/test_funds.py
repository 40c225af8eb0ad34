"""Fund responses: parsing edge cases, order-independent price merges, CSV round trip and fetching."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from skyframe.sources import http

UTC = dt.timezone.utc


def _responses(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, status_code int, body string")


def _body(code, entries, status="SUCCESS", name="Alpha Fund"):
    data = ", ".join(f'{{"date": "{d}", "nav": "{n}"}}' for d, n in entries)
    return (f'{{"meta": {{"fund_house": "House", "scheme_code": {code}, "scheme_name": "{name}"}}, '
            f'"data": [{data}], "status": "{status}"}}')


def test_fetch_records_status_and_body(spark, tmp_dir):
    good = os.path.join(tmp_dir, "scheme.json")
    with open(good, "w") as fh:
        fh.write('{"status": "SUCCESS"}')
    urls = spark.createDataFrame([(f"file://{good}",), (f"file://{tmp_dir}/absent.json",), (None,)], "url string")
    got = {r.url: r for r in http.fetch_urls(urls, partitions=2, timeout=2, retries=0).collect()}
    assert got[f"file://{good}"].status_code == 200 and got[f"file://{good}"].body == '{"status": "SUCCESS"}'
    missing = got[f"file://{tmp_dir}/absent.json"]
    assert missing.status_code is None and missing.body is None and missing.error
    assert len(got) == 2
