"""Tests for secret scanning and the scan ledger. All credentials here are fake."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from stockwright.llm import jobs
from stockwright.llm.secret_scans import (
    BASE_RULES,
    Rule,
    mask_secrets,
    read_ledger,
    scan_for_secrets,
)
from stockwright.operators import relational
from tests.llm.support import create_documents_df, collect_sorted, create_df
from tests.support import collect_tuples, fail_on_write

HISTORY_SCHEMA = "path string, revision int, text string"
HEX_DIGITS = "0123456789abcdef"


def reference_secret_spans(text):
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assignment_pattern += "([A-Za-z0-9+/_.=-]+)"
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 12
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 18
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
        ],
    }
    spans = [
        (kind, *match.span())
        for kind in matches_by_kind
        for match in matches_by_kind[kind]
    ]
    spans.sort(key=lambda span: span[1])
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_spans_match_regex_reference(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "token=",
        "Secret' : \"",
        "API_KEY:",
        "AKIA",
        "XXXXXXX",
        HEX_DIGITS[:8],
        "a",
        " ",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    texts += [
        None,
        "",
        HEX_DIGITS,
        HEX_DIGITS,
        "token=secret: XXXXXXXXXXXXXX",
        "toKen=XXXXXXXXXXXX",
    ]
    texts.append(f"é {HEX_DIGITS} " * 50_000)
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(jobs.secret_scan(spark, str(tmp_path)))
    assert [row[1:] for row in rows] == [
        reference_secret_spans(text or "") for text in texts
    ]


@pytest.mark.parametrize("max_broadcast_keys", [1000, 0])
def test_scans_only_new_blobs_and_rule_versions(
    spark, tmp_path, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    ledger_path = str(tmp_path)
    pin_rule = Rule("pin", "pin [0-9]{4}")

    def run_scan(rows, rules):
        scanned_df = scan_for_secrets(
            create_df(spark, rows, HISTORY_SCHEMA), ledger_path, rules=rules
        )
        num_blob_rule_pairs = (
            read_ledger(spark, ledger_path)
            .select(F.sum(F.size("rule_versions")))
            .first()[0]
        )
        return [
            row[2]
            for row in collect_tuples(scanned_df, "path", "revision", "findings.kind")
        ], num_blob_rule_pairs

    history = [
        ("a", 1, f"{HEX_DIGITS} pin 1234"),
        ("a", 2, "pin 12"),
        ("b", 1, f"{HEX_DIGITS} pin 1234"),
    ]
    assert run_scan(history, BASE_RULES) == ([["hex"], [], ["hex"]], 6)
    history += [("c", 1, "pin 12"), ("c", 2, HEX_DIGITS)]
    both_kinds = ["hex", "pin"]
    assert run_scan(history, [*BASE_RULES, pin_rule]) == (
        [both_kinds, [], both_kinds, [], ["hex"]],
        12,
    )
    assert run_scan(history[1:], [Rule("pin", "pin [0-9]{2}")]) == (
        [["pin"]] * 3 + [[]],
        15,
    )
    assert run_scan(history[:1], [pin_rule]) == ([["pin"]], 15)


def test_failed_scan_does_not_update_ledger(spark, tmp_path):
    docs_df = create_documents_df(spark, [HEX_DIGITS])
    with pytest.raises(Exception, match="stopped"):
        scan_for_secrets(fail_on_write(docs_df), str(tmp_path))
    assert read_ledger(spark, str(tmp_path)).collect() == []
    assert collect_tuples(
        scan_for_secrets(docs_df, str(tmp_path)), "findings.kind"
    ) == [(["hex"],)]


def test_masks_all_secret_kinds_and_preserves_other_text(spark, tmp_path):
    pem_header = "-----BEGIN EC PRIVATE KEY-----"
    cases = {
        f"😀 password={HEX_DIGITS}XY,\ufeff{HEX_DIGITS}\ufeff!": "😀 password=#,\ufeff#\ufeff!",
        f"{HEX_DIGITS} AKIA{'X' * 16}": "# #",
        f"{pem_header}\n{'X' * 64}\n-----END": f"{pem_header}#-----END",
        f'{{"pem": "{pem_header}\\n{"X" * 64}\\n-----END"}}': f'{{"pem": "{pem_header}#-----END"}}',
        f"eyJ{'X' * 9}.eyJ{'X' * 9}.{'X' * 20} ghp_{'X' * 36}": "# #",
        "ftp://kim:madeup@host.example:21/": "ftp://kim:#@host.example:21/",
        "token: short http://host.example:8080/a@b": "token: short http://host.example:8080/a@b",
        f"é {HEX_DIGITS} " * 30_000: "é # " * 30_000,
        None: None,
    }
    scanned_df = scan_for_secrets(create_documents_df(spark, cases), str(tmp_path))
    masked_df = scanned_df.select(
        "text", mask_secrets(F.col("text"), F.col("findings"), "#")
    )
    assert dict(masked_df.collect()) == cases


def test_handles_duplicate_rows_column_collisions_and_empty_tables(spark, tmp_path):
    docs_df = create_df(spark, [(None, None, HEX_DIGITS)] * 2, HISTORY_SCHEMA)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["blob", "findings", "_key_hash"], F.lit("own"))
    )
    assert scan_for_secrets(docs_df.limit(0), str(tmp_path)).collect() == []
    scanned_df = scan_for_secrets(docs_df, str(tmp_path))
    assert (
        collect_tuples(scanned_df, "blob", "_key_hash", "findings.end")
        == [("own", "own", [16])] * 2
    )
