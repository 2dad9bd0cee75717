import random
import re
import textwrap
from collections import defaultdict
from itertools import accumulate, pairwise

from skylull.llm.license_scan import scan_licenses
from skylull.llm.license_templates import (
    TEMPLATES,
    LICENSE_TEXTS,
    Template,
    load_templates,
)
from skylull.llm.queries import document_licenses, read_table
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    get_physical_plan,
    generate_text,
)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def make_bigrams(text: str) -> list:
    return list(pairwise(split_words(text)))


def brute_force_matches(text: str, templates) -> list:
    """Match each template against all delimited passages and template-length windows, best first."""
    bigrams = make_bigrams(text)
    passage_spans = set()
    matches = []
    for delimiter in (r"\Z", r"\n\s*\n", r"\n", r"[.!?]\s|\n"):
        word_counts = (
            len(split_words(part)) for part in re.split(delimiter, text, flags=re.ASCII)
        )
        passage_spans |= {
            (a, b - 1) for a, b in pairwise(accumulate(word_counts, initial=0)) if b > a
        }
    for name, template in templates:
        template_bigrams, length = set(template), len(template)
        if template_bigrams.isdisjoint(bigrams):
            continue
        window_spans = {
            (start, start + length) for start in range(len(bigrams) - length + 1)
        }
        for start, stop in passage_spans | window_spans:
            span_bigrams = set(bigrams[start:stop])
            if (score := dice(span_bigrams, template_bigrams)) >= 0.8:
                positions = {
                    i for i in range(start, stop) if bigrams[i] in template_bigrams
                }
                matches.append(
                    (
                        len(span_bigrams ^ template_bigrams)
                        - len(span_bigrams & template_bigrams),
                        name,
                        start,
                        score,
                        positions,
                    )
                )
    return sorted(matches)


def dice(left: set, right: set) -> float:
    return 2 * len(left & right) / (len(left) + len(right))


def brute_force_scan(rows) -> dict:
    templates = [
        (template.license, make_bigrams(template.text)) for template in TEMPLATES
    ]
    matches_by_doc = defaultdict(list)
    for doc_id, text in rows:
        matches, matched_positions = matches_by_doc[doc_id], set()
        for _, name, _, score, positions in brute_force_matches(text or "", templates):
            if matched_positions.isdisjoint(positions):
                matched_positions |= positions
                matches.append((-score, name))
    return {
        doc_id: (
            (min(matches)[1], -min(matches)[0], sorted({name for _, name in matches}))
            if matches
            else (None, None, [])
        )
        for doc_id, matches in matches_by_doc.items()
    }


def run_license_scan(spark, rows, **options) -> dict:
    results = scan_licenses(make_documents_df(spark, rows), **options).collect()
    assert len(results) == len({doc_id for doc_id, _ in rows})
    return {row.doc_id: tuple(row[1:]) for row in results}


def test_pruning_preserves_matches_near_threshold(spark):
    # Licence texts are deliberately truncated, padded or corrupted for this test.
    rng, texts = random.Random(0), []
    for template in [*TEMPLATES[:19] * 12, *TEMPLATES[19::3]]:
        words = template.text.split()
        size = rng.randrange(len(words) // 2 + 1)
        resized = [
            words[size:],
            words[: len(words) - size],
            [*words, generate_text(size, size)],
        ]
        corrupted = [word if rng.random() > 0.1 else "zzz" for word in words]
        texts.append(" ".join(rng.choice([*resized, corrupted])))
    rows = [*edge_case_rows(), *enumerate(texts, 1000), (101, "All rights reserved")]
    expected = brute_force_scan(rows)
    assert 100 < sum(bool(result[0]) for result in expected.values()) < len(texts) - 30
    assert run_license_scan(spark, rows) == expected


def test_detects_licenses_regardless_of_position_and_formatting(spark):
    comment = textwrap.indent(textwrap.fill(LICENSE_TEXTS["Apache-2.0"][0], 60), "# ")
    texts = [
        f"Copyright (c) 2020 A. Made-Up Name\n\n{textwrap.fill(LICENSE_TEXTS['MIT'][0], 70)}",
        f"{comment}\n\n{generate_text(1, 900)}",
        f"{generate_text(2, 20_000)}. RELEASED UNDER THE MIT LICENCE! {generate_text(3, 50)}\nAll rights reserved.",
        "We asked whether the MIT License or some other license would suit the work best.",
    ]
    results = run_license_scan(spark, list(enumerate(texts)))
    assert [results[doc_id][2] for doc_id in range(4)] == [
        ["MIT"],
        ["Apache-2.0"],
        ["All-Rights-Reserved", "MIT"],
        [],
    ]


def test_wrapped_license_in_long_text_matches_only_itself(spark):
    # Embed each licence text, both plain and as a comment, between lines of synthetic prose.
    cases = [(template, prefix) for template in TEMPLATES for prefix in ("", "# ")]
    texts = [
        f"{generate_text(i, 300)}\n{textwrap.indent(textwrap.fill(text, 60), prefix)}\n{generate_text(-i, 200)}"
        for i, ((_, text), prefix) in enumerate(cases)
    ]
    expected = {i: (name, 1.0, [name]) for i, ((name, _), _) in enumerate(cases)}
    assert run_license_scan(spark, list(enumerate(texts))) == expected


def test_detects_notices_mid_sentence_and_adjacent_to_other_licenses(spark):
    # The sentences and the company name are synthetic test data.
    bsd = LICENSE_TEXTS["BSD-3-Clause"][0].replace(
        "the copyright holder nor", "Made-Up Ltd nor"
    )
    cases = {
        "This software is released under the MIT License and comes with no support.": [
            "MIT"
        ],
        f"Made-Up Ltd, all rights reserved, {bsd}": [
            "All-Rights-Reserved",
            "BSD-3-Clause",
        ],
        bsd.replace("3. ", "All rights reserved. 3. "): [
            "All-Rights-Reserved",
            "BSD-3-Clause",
        ],
        f"see {LICENSE_TEXTS['GPL-3.0'][0]} {LICENSE_TEXTS['LGPL-2.1'][0]} too": [
            "GPL-3.0",
            "LGPL-2.1",
        ],
        "This work is licensed under the terms that we agreed on last week.": [],
    }
    results = run_license_scan(spark, list(enumerate(cases)))
    assert [results[doc_id][2] for doc_id in range(len(cases))] == list(cases.values())


def test_custom_templates_break_ties_by_license_name(spark, tmp_path):
    (tmp_path / "B-1.0.txt").write_text("Do what you like with it.")
    templates = (
        *load_templates(str(tmp_path)),
        Template("A", "do what you like, with it"),
    )
    templates += (Template("C", ""),)
    results = run_license_scan(
        spark, [(1, "Do what you like with it")], templates=templates
    )
    assert results == {1: ("A", 1.0, ["A"])}


def test_scans_sample_corpus_without_python_udfs_or_cross_join(spark, corpus):
    licenses_df = document_licenses(spark, corpus)
    assert not re.search(
        "Python|Arrow|ExistingRDD|NestedLoop|Cartesian", get_physical_plan(licenses_df)
    )
    rows = licenses_df.join(read_table(spark, corpus, "documents"), "doc_id").collect()
    notices = {
        "MIT": "Released under the MIT License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    }
    for name, line in notices.items():
        rows_with_notice = [row for row in rows if line in row.text.splitlines()]
        assert rows_with_notice and all(
            name in row.licenses for row in rows_with_notice
        )
    assert all(
        re.search("(?i)license|rights reserved", row.text)
        for row in rows
        if row.license
    )


def test_empty_input_returns_empty_result(spark):
    assert run_license_scan(spark, []) == {}
