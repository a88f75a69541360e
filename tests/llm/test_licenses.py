"""Test license scanning on a synthetic file tree."""

import math
import random
import textwrap
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.llm import licenses
from tallyloom.llm.license_templates import (
    LICENSE_NOTICES,
    standard_templates,
    load_full_license_texts,
)
from tallyloom.session import create_local_df
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id long, path string, text string"
MIT_FILE = "Copyright (c) 2020 A. Nonymous\n\n" + textwrap.fill(
    LICENSE_NOTICES["MIT"], 60
)


def header(license_id, width=72):
    return (
        textwrap.indent(textwrap.fill(LICENSE_NOTICES[license_id], width), "# ")
        + "\nimport os\n"
    )


# Each entry is (path, text, expected license, expected basis, expected origin).
TREE = [
    ("p/LICENSE", MIT_FILE, "MIT", "own", None),
    ("p/a.py", generate_prose(1), "MIT", "inherited", "p"),
    ("p/a.py", generate_prose(1), "MIT", "inherited", "p"),
    ("/p/./x//y/null.py", None, "MIT", "inherited", "p"),
    ("p/license.py", "", "MIT", "inherited", "p"),
    (
        "p/talk.txt",
        "She lost her driving licence in the rain.",
        "MIT",
        "inherited",
        "p",
    ),
    ("p/apache.py", header("Apache-2.0"), "Apache-2.0", "own", None),
    ("p/two.c", header("GPL-2.0"), "GPL-2.0", "own", None),
    ("p/three.c", header("GPL-3.0"), "GPL-3.0", "own", None),
    (
        "p/tag.c",
        "// SPDX-License-Identifier: MPL-2.0\r\nint x;",
        "MPL-2.0",
        "own",
        None,
    ),
    (
        "p/long",
        generate_prose(2, 200_000) + "\nLicenced under CC BY-SA 4.0",
        "CC-BY-SA-4.0",
        "own",
        None,
    ),
    (
        "p/v/COPYING.txt",
        textwrap.fill(LICENSE_NOTICES["BSD-3-Clause"]),
        "BSD-3-Clause",
        "own",
        None,
    ),
    ("p/v/w/deep.c", "x", "BSD-3-Clause", "inherited", "p/v"),
    ("p/vv/beside.c", "x", "MIT", "inherited", "p"),
    ("p/odd/Licence", "Ask my aunt first.", "NOASSERTION", "inherited", "p/odd"),
    ("p/odd/z.c", "x", "NOASSERTION", "inherited", "p/odd"),
    ("q/LICENSE-MIT", LICENSE_NOTICES["MIT"], "MIT", "own", None),
    ("q/LICENSE-ISC", LICENSE_NOTICES["ISC"], "ISC", "own", None),
    ("q/tied.rs", "x", "ISC", "inherited", "q"),
    ("r/alone.txt", "x", None, "none", None),
    ("", "x", None, "none", None),
    (None, "x", None, "none", None),
    (None, "All rights reserved.", "LicenseRef-Proprietary", "own", None),
]


def test_resolves_own_or_nearest_ancestor_license_without_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    files_df = create_local_df(spark, [(None, *file[:2]) for file in TREE], SCHEMA)
    result_df = licenses.scan_licenses(
        with_conflicting_columns(files_df), standard_templates(spark)
    )
    expected = Counter((file[0], *file[2:]) for file in TREE)
    assert rows(result_df, "path", "license", "basis", "origin") == expected
    assert plans and not any(
        keyword in "".join(plans) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_detects_header_regardless_of_line_wrapping(spark):
    code = "".join(f"\ndef add_{n}(x):\n    return x + {n}\n" for n in range(30))
    files = [
        (
            width,
            license_id,
            (header(license_id, width) + code).replace("\n", line_ending),
        )
        for license_id in LICENSE_NOTICES
        for width in (30, 50, 60, 79)
        for line_ending in ("\n", "\r\n")
    ]
    result_df = licenses.scan_licenses(
        create_local_df(spark, files, SCHEMA), standard_templates(spark)
    )
    assert rows(result_df, "path", "license") == {
        (name, name): 8 for name in LICENSE_NOTICES
    }


def test_detects_every_template_with_and_without_adjacent_code(spark):
    templates_df = standard_templates(spark)
    code = "".join(
        f"\ndef add_{n}(source):\n    return source + {n}" for n in range(200)
    )
    files = [(0, "p/LICENSE", MIT_FILE, "MIT")]
    for license_id, text in templates_df.collect():
        wrapped = (
            textwrap.fill(text, width, break_long_words=False) for width in (16, 40, 72)
        )
        for notice in (text, *(textwrap.indent(lines, "# ") for lines in wrapped)):
            for content in (notice, notice + code, "import os\n" + notice + code):
                files.append((len(files), "p/a.py", content, license_id))
    result_df = licenses.scan_licenses(
        create_local_df(spark, files, f"{SCHEMA}, truth string"), templates_df
    )
    expected = Counter((file[0], file[3], "own") for file in files)
    assert rows(result_df, "doc_id", "license", "basis") == expected


@pytest.mark.parametrize("min_cosine", [0.3, 0.55])
def test_detects_every_line_meeting_cosine_threshold(spark, min_cosine):
    # Use a synthetic license and template fragments deliberately mixed with noise.
    custom_df = create_local_df(
        spark, [("Aunt", "Frag erst meine Tante, 42")], "license string, text string"
    )
    templates_df = standard_templates(spark).union(custom_df)
    rng = random.Random(1)
    lines = []
    for _, text in templates_df.collect() * 10:
        words = text.split()
        fragment = words[rng.randrange(len(words)) :][
            : rng.randint(1, 60)
        ] * rng.randint(1, 3)
        lines.append(
            (
                len(lines),
                "a",
                " ".join([*fragment, generate_prose(len(lines), rng.randrange(8))]),
            )
        )
    files_df = create_local_df(spark, lines, SCHEMA)
    passages_df = files_df.selectExpr("doc_id AS passage_id", "text AS passage")
    matches_df = licenses.match_templates(passages_df, templates_df).where(
        f"cosine >= {min_cosine}"
    )
    expected = rows(matches_df, "passage_id", "license")
    result_df = licenses.scan_licenses(files_df, templates_df, min_cosine).where(
        "basis = 'own'"
    )
    assert len(expected) > 100 and rows(result_df, "doc_id", "license") == expected


def test_matches_long_license_files_on_full_text(spark):
    texts = load_full_license_texts()
    assert {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    } <= set(texts)
    # Synthetic AGPL text for this test: the AGPL title followed by the GPL body.
    title = "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"
    texts["AGPL-3.0"] = title + texts["GPL-3.0"].partition("29 June 2007")[2]
    files, expected = [], Counter()
    for name, text in texts.items():
        without_appendix = text.partition("END OF TERMS AND CONDITIONS")[0]
        for directory, content in ((name, text), (f"short-{name}", without_appendix)):
            files += [
                (0, f"{directory}/LICENSE", content),
                (0, f"{directory}/a.c", "x"),
            ]
            expected.update(
                [(f"{directory}/LICENSE", name), (f"{directory}/a.c", name)]
            )
    result_df = licenses.scan_licenses(
        create_local_df(spark, files, SCHEMA), standard_templates(spark)
    )
    assert rows(result_df.where("cosine > 0.9"), "path", "license") == expected


def test_root_license_applies_to_all_files(spark):
    files_df = create_local_df(
        spark, [(1, "LICENSE", MIT_FILE), (2, "a/b/c", "x"), (3, "d", "x")], SCHEMA
    )
    result_df = licenses.scan_licenses(files_df, standard_templates(spark))
    assert rows(result_df, "license", "origin") == {("MIT", None): 1, ("MIT", ""): 2}


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = {"x": "a b a c", "y": "b d", "z": "e"}

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    def cosine(left, right):
        return sum(
            weight * vectorize(right)[term] for term, weight in vectorize(left).items()
        )

    texts = ["a b q q", "b d d", "q", "..."]
    passages_df = create_local_df(
        spark, list(zip(texts, texts)), "passage_id string, passage string"
    )
    templates_df = create_local_df(
        spark, [*templates.items(), (None, "a")], "license string, text string"
    )
    assert sorted(licenses.match_templates(passages_df, templates_df).collect()) == [
        ("a b q q", "x", pytest.approx(cosine("a b q q", templates["x"]), abs=1e-6)),
        ("b d d", "y", pytest.approx(cosine("b d d", templates["y"]), abs=1e-6)),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert licenses.scan_licenses(empty_df, standard_templates(spark)).count() == 0
