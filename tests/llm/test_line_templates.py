import random
import re
from collections import defaultdict
from itertools import combinations

from couchvote.llm import jobs
from couchvote.llm.line_templates import (
    TemplateConfig,
    drop_recurring_lines,
    list_templates,
)
from tests.helpers import assert_same_rows, read_table, track_shuffled_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    spaced,
    with_conflicting_columns,
)


def wording_of(line: str) -> tuple:
    """Tokenize a line as the default config does, masking variable fields with ``None``."""
    tokens = spaced(line)
    masked = [None if re.search("[0-9@/]", token) else token for token in tokens]
    return tuple(masked if 3 * sum(map(bool, masked)) >= len(tokens) else tokens)


def partition_template(pattern: tuple) -> list[tuple]:
    n_parts = 3 * len(pattern) // 10 + 1
    return [(len(pattern), pattern[:2], n, pattern[n::n_parts]) for n in range(n_parts)]


def fit(left: tuple, right: tuple) -> bool:
    n_literals = min(sum(map(bool, pattern)) for pattern in (left, right))
    return sum(a != b for a, b in zip(left, right, strict=True)) <= 3 * n_literals // 10


def brute_force_remove_templates(texts: list[str]) -> list[str]:
    """Return each text with its recurring lines removed. ``texts`` must be sorted by doc id."""
    occurrences = defaultdict(list)
    for doc, text in enumerate(texts):
        for line_number, line in enumerate(text.split("\n")):
            occurrences[wording_of(line)].append((doc, line_number))
    occurrences.pop((), None)

    def rank_key(pattern: tuple) -> tuple:
        docs, line_numbers = zip(*occurrences[pattern], strict=True)
        return -len({texts[doc] for doc in docs}), min(docs), min(line_numbers)

    exemplars = {}
    templates = defaultdict(set)
    docs_by_template = defaultdict(set)
    for pattern in sorted(occurrences, key=rank_key):
        candidates = [
            exemplars.setdefault(part, pattern) for part in partition_template(pattern)
        ]
        best_match = min(
            (other for other in candidates if fit(pattern, other)),
            key=rank_key,
            default=(),
        )
        templates[pattern] = {pattern, best_match or pattern}
        for template in templates[pattern]:
            docs_by_template[template].update(doc for doc, _ in occurrences[pattern])

    def should_drop(template: tuple, doc: int) -> bool:
        doc_ids = docs_by_template[template]
        is_exempt = len({texts[doc_id] for doc_id in doc_ids}) < 5 and doc == min(
            doc_ids
        )
        return (
            len(doc_ids) >= 5 or (len(doc_ids) - 1) * len(template) >= 50
        ) and not is_exempt

    def should_keep(line: str, doc: int) -> bool:
        return not any(
            should_drop(template, doc) for template in templates[wording_of(line)]
        )

    return [
        "\n".join(x for x in text.split("\n") if should_keep(x, n))
        for n, text in enumerate(texts)
    ]


def test_job_matches_brute_force(spark, medium_dir):
    ids, texts = zip(*sorted(doc[:2] for doc in read_table(medium_dir, "documents")))
    cleaned = brute_force_remove_templates(texts)
    assert (
        0.1
        < sum(after != before for after, before in zip(cleaned, texts)) / len(texts)
        < 0.6
    )
    result = jobs.remove_boilerplate(spark, medium_dir).select("doc_id", "text")
    assert_same_rows(result, list(zip(ids, cleaned)))

    leaves = defaultdict(list)
    for doc, text in enumerate(cleaned):
        for pattern in (
            tokens for tokens in map(wording_of, text.split("\n")) if len(tokens) >= 50
        ):
            leaves[len(pattern), pattern[:2]].append((doc, pattern))
    pairs = (pair for leaf in leaves.values() for pair in combinations(leaf, 2))
    assert not any(
        doc_a != doc_b and fit(pattern_a, pattern_b)
        for (doc_a, pattern_a), (doc_b, pattern_b) in pairs
    )


def test_job_keeps_first_occurrence_of_lines_repeated_by_duplicate_documents(
    spark, tmp_path
):
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    rare = generate_text(rng, 8)
    common = generate_text(rng, 9)
    rows = [(n, f"{rare}\n{passage}") for n in (2, 1)] + [
        (n, common) for n in (None, 6, 5, 4, 3)
    ]
    rows += [(n, f"Seen last by {name}") for n, name in enumerate("aaaaabcde", 10)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {1: f"{rare}\n{passage}", 2: rare, 3: common}
    result = jobs.remove_boilerplate(spark, str(tmp_path)).select("doc_id", "text")
    assert_same_rows(result, [(n, expected.get(n, "")) for n, _ in rows])


def test_generalises_variable_fields_and_preserves_prose(spark, any_layout):
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    rows = []
    expected = []
    for n in range(60):
        body = f"Posted by {generate_text(rng, 7)}\n\n{n} {n + 1} {n + 2} {n + 3}"
        # Names and addresses are synthetic. Each town is common, but each author-town pair is rare.
        byline = f"Posted by {'abcdefghij'[n % 10]} in {'uvwxyz'[n // 10]} under world news today"
        footer = f"Page {n} of 60, write to {generate_text(rng, 1)}@example.org"
        greeting = f"Welcome back dear {generate_text(rng, 1)}"
        rows.append((n, "\n".join([byline, body, footer, greeting, passage])))
        expected.append((n, body, [0, 4, 5, 6]))
    result = drop_recurring_lines(documents(spark, rows)).collect()
    assert_same_rows([row[:3] for row in result], expected)
    assert len({tuple(row.templates) for row in result}) == 1


def test_passage_shared_by_few_texts_is_kept_only_in_the_first(spark, any_layout):
    rng = random.Random(2)
    passage = generate_text(rng, 51)
    too_short = generate_text(rng, 16)
    bodies = [generate_text(rng, 60) for _ in range(4)]
    quotes = [passage, passage, f"{passage}!", generate_text(rng, 51)]
    rows = [(n, f"{bodies[n]}\n{too_short}\n{quotes[n]}") for n in range(4)]
    docs = documents(spark, [*rows, (9, rows[0][1])])
    changed = drop_recurring_lines(docs).filter("size(dropped_lines) > 0")
    assert_same_rows(
        changed["doc_id", "text"], [(n, f"{bodies[n]}\n{too_short}") for n in (1, 2)]
    )
    assert list_templates(docs, TemplateConfig(repeated_tokens=None)).collect() == []


def test_document_frequency_threshold_decreases_with_line_length(spark):
    rng, rows, emptied_ids = random.Random(6), [], []
    for n_words, min_texts in {
        200: 2,
        51: 2,
        50: 2,
        49: 3,
        25: 3,
        24: 4,
        17: 4,
        16: 5,
    }.items():
        for n_texts in (min_texts - 1, min_texts):
            line = generate_text(rng, n_words)
            if n_texts == min_texts:
                emptied_ids += range(len(rows) + (n_texts < 5), len(rows) + n_texts)
            rows += [replace_words(rng, line, [5]) for _ in range(n_texts)]
    result = drop_recurring_lines(documents(spark, enumerate(rows))).filter("text = ''")
    assert sorted(row.doc_id for row in result.collect()) == emptied_ids


def test_shuffle_scales_linearly_for_unrelated_paragraphs_in_one_leaf(spark):
    rng, n_rows = random.Random(7), []
    for n_texts in (2000, 4000):
        docs = documents(
            spark, [(n, f"In the {generate_text(rng, 98)}") for n in range(n_texts)]
        )
        with track_shuffled_rows(spark) as shuffle_counts:
            assert (
                drop_recurring_lines(docs).filter("size(dropped_lines) > 0").collect()
                == []
            )
        n_rows += shuffle_counts
    assert 1.8 < n_rows[1] / n_rows[0] < 2.2


def replace_words(rng: random.Random, line: str, positions) -> str:
    return " ".join(
        generate_text(rng, 1, "bb") if i in positions else w
        for i, w in enumerate(line.split())
    )


def test_long_lines_match_with_up_to_30_percent_of_tokens_differing(spark):
    rng, rows = random.Random(3), []
    for n_words, n_varying, n_texts in [
        (40, 12, 5),
        (300, 90, 2),
        (40, 13, 5),
        (300, 91, 2),
    ]:
        line, positions = generate_text(rng, n_words), range(2, 2 + 3 * n_varying, 3)
        rows += [replace_words(rng, line, positions) for _ in range(n_texts)]
    emptied = drop_recurring_lines(documents(spark, enumerate(rows))).filter(
        "text = ''"
    )
    assert sorted(row.doc_id for row in emptied.collect()) == [0, 1, 2, 3, 4, 6]


def test_detects_recurring_passage_with_different_edits_per_text(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 100)
    similar = [
        replace_words(rng, passage, rng.sample(range(2, 100), 10)) for _ in range(12)
    ]
    dissimilar = [
        replace_words(rng, passage, rng.sample(range(2, 100), 31)) for _ in range(12)
    ]
    result = drop_recurring_lines(documents(spark, enumerate(similar + dissimilar)))
    assert_same_rows(result["doc_id", "text"], list(enumerate([""] * 12 + dissimilar)))


def test_lists_templates_with_wildcards_for_variable_fields(spark):
    rows = [
        (n, f"Seen by {name} on {n} May\n{name}\nsee also")
        for n, name in enumerate("abcde")
    ]
    templates = list_templates(documents(spark, rows)).drop("template")
    assert_same_rows(templates, [(5, "Seen by <*> on <*> May"), (5, "see also")])


def test_counts_duplicates_once_and_optionally_keeps_first_occurrence(spark):
    rng = random.Random(1)
    rows = [(n, "kaki tanu\n" * 9) for n in range(10, 20)]
    rows += [(n, f"see also\n{generate_text(rng, 5)}") for n in (None, 4, 3, 3)] + [
        (5, "see also")
    ]
    config = TemplateConfig(min_docs=3)
    changed = drop_recurring_lines(documents(spark, rows), config, spare_first=True)
    changed = changed.filter("size(dropped_lines) > 0").select("doc_id", "text")
    assert_same_rows(changed, [(None, rows[10][1][9:]), (4, rows[11][1][9:]), (5, "")])


def test_handles_edge_case_rows_many_lines_and_conflicting_columns(spark):
    rows = [
        (n, "see also\n" * (50_000 if n == 0 else n) + "abcde"[n]) for n in range(5)
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *rows])
    result = drop_recurring_lines(
        with_conflicting_columns(docs, "templates", "fields", "text_key")
    ).collect()
    assert_columns_preserved(result)
    assert_same_rows(
        [row[:2] for row in result], [*EDGE_CASE_ROWS, *enumerate("abcde")]
    )


def test_handles_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []
