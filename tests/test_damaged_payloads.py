"""The decoders agree with Python's standard library parsers on which payloads are valid.

The payloads are synthetic, and are fuzzed by truncating them at every offset and applying random edits.
"""

import json
import random
from xml.etree import ElementTree

from pyspark.sql.functions import col, when

from plumbline.functions.records import array_length
from plumbline.sources.pages import (
    parse_csv_records,
    parse_json_arrays,
    parse_json_pages,
    xml_pages,
)
from tests.helpers import multiset, frame, collect_rows
from tests.world import xml_text

RECORDS = '[{"a": "x\\"y", "b": [1, {"c": null}]}, {"a": -1.5}, {}]'


def corrupted_variants(text, noise_chars):
    rng = random.Random(9)
    variants = {text[:end] for end in range(len(text) + 1)}
    for _ in range(1_500):
        offset = rng.randrange(len(text) + 1)
        variants.add(
            text[:offset]
            + rng.choice(["", *noise_chars])
            + text[offset + rng.randrange(3) :]
        )
    return sorted(variants)


def assert_counts_agree(spark, decode, payloads, count_records):
    pages_df = decode(
        frame(spark, "text string, payload string", [(text, text) for text in payloads])
    )
    actual_counts = collect_rows(
        pages_df.select(
            "text", when(col("page_fault").isNull(), array_length("records"))
        )
    )
    assert (
        list(
            actual_counts
            - multiset(*((text, count_records(text)) for text in payloads))
        )
        == []
    )


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_json_pages(spark):
    def count_records(text):
        page = try_parse_json(text)
        records = page.get("value") if isinstance(page, dict) else None
        return len(records) if isinstance(records, list) else None

    payloads = corrupted_variants(
        f'{{"@odata.count": 3, "value": {RECORDS}}}', "{}[],:\"'\\ 0x\n\x00"
    )
    assert_counts_agree(
        spark,
        lambda df: parse_json_pages(df, "struct<a: string>"),
        payloads,
        count_records,
    )


def test_json_arrays(spark):
    def count_records(text):
        return (
            len(try_parse_json(text))
            if isinstance(try_parse_json(text), list)
            else None
        )

    payloads = corrupted_variants(RECORDS, "{}[],:\"'\\ 0x\n\x00")
    assert_counts_agree(
        spark,
        lambda df: parse_json_arrays(df, "map<string, string>"),
        payloads,
        count_records,
    )


def test_xml_pages(spark):
    def count_records(text):
        try:
            page = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return None
        return None if page.find("COLUMNS") is None else len(page.findall("DATA"))

    payloads = corrupted_variants(
        xml_text(["A", "B"], ["1", "x & y"], ["", ""]), '<>/&;"= x\t\x00'
    )
    assert_counts_agree(spark, xml_pages, payloads, count_records)


def test_every_csv_line_is_decoded_or_rejected(spark):
    lines = [line for line in corrupted_variants('1,"a, ""b""",c', ',"\\ \x00') if line]
    files_df = frame(
        spark,
        "text string, payload string",
        [(line, f"header\n{line}\n1,2,3") for line in lines],
    )
    decoded_df = parse_csv_records(files_df, ["a", "b", "c"])
    assert collect_rows(decoded_df.filter("record_no = 1"), "text") == multiset(
        *zip(lines)
    )
    assert collect_rows(
        decoded_df.filter("record_no = 2"), "c", "reject_reason"
    ) == multiset(*[("3", None)] * len(lines))


def test_csv_line_exceeding_parser_column_limit_is_rejected(spark):
    files_df = frame(
        spark,
        "payload string",
        [("header\n" + "," * 30_000 + '\n1,"' + "," * 30_000 + '",3',)],
    )
    assert collect_rows(
        parse_csv_records(files_df, ["a", "b", "c"]), "record_no", "reject_reason"
    ) == multiset((1, "wrong_width"), (2, None))


def test_xml_external_entity_cannot_read_local_file(spark, tmp_path):
    secret_file = tmp_path / "private.txt"
    secret_file.write_text("made-up secret")
    doctype = f'<!DOCTYPE RETS [<!ENTITY file SYSTEM "{secret_file.as_uri()}">]>'
    payload = doctype + xml_text(["A"], ["here"]).replace("here", "&file;")
    assert collect_rows(
        xml_pages(frame(spark, "payload string", [(payload,)])), "records", "page_fault"
    ) == multiset((None, "malformed"))
