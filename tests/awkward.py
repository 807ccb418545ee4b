"""A small edge-case dataset for the tests. All data, including the malformed text, is synthetic.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common.
Keys are skewed: one example, run, experiment and model each make up about a third of their table.
"""

import json
import random
from datetime import datetime, timedelta, timezone

START_TIME = datetime(2025, 3, 16, 22, tzinfo=timezone.utc)
NAN, INFINITY = float("nan"), float("inf")

NAMES = [
    *(
        "alvorix",
        "Alvorix",
        "alvorex",
        "alvorixe",
        "belzumel",
        "β-cetuxole",
        "γ-cetuxole",
    ),
    *("3'-doravex", "2,4-elpane", "fenbrastin sulfate", "𝛼-golvex", "none", "Éstrelin"),
]
FILLERS = [
    "The",
    "with",
    ",",
    ".",
    "dose",
    "Rose",
    '"quoted"',
    "back\\slash",
    "a|b",
    "None",
]
WHITESPACE = [" ", " ", " ", "  ", "\t", "\n", "\x0b", "\u00a0"]

EDGE_CASE_REPLIES = [
    *(
        None,
        "",
        " ",
        "[]",
        "[ ]",
        "[,]",
        "[alvorix, ]",
        "[alvorix ,belzumel]",
        "[[alvorix]",
    ),
    *(
        "[alvorix]\n",
        "[alvorix]\r\n",
        "[alvorix]\u2028",
        "[alvorix]\n\n",
        " [alvorix]",
        "] [",
    ),
    *(
        '["alvorix",]',
        '["alvorix" "e"]',
        "['alvorix' 'belzumel']",
        "('alvorix',)",
        "'none'",
    ),
    *(
        '["alvorix", None, True, 25]',
        '["alvorix", null]',
        '[["alvorix", "belzumel"]]',
        "{[]:1}",
    ),
    *(
        '{"drugs": ["alvorix"]}',
        'Sure: ["alvorix"].',
        '["alvorix',
        '["\\u03b2-cetuxole"]',
        "Sorry",
    ),
    '[\n  "belzumel"\n]',
    json.dumps(["alvorix", "belzumel"] * 3_000),
]

EDGE_CASE_LINES = [
    *(
        None,
        "",
        " \t",
        "404",
        "null",
        "[]",
        "not json",
        '{"sentence": "cut',
        '{"sentence": "s"}',
    ),
    '{"sentence": null, "spans": []}',
    '{"sentence": 5, "spans": []}',
    '{"sentence": {"twice": 1, "twice": 2}, "spans": []}',
    '{"sentence": 1e999999, "spans": []}',
    '{"sentence": ' + "[" * 990 + "]" * 990 + ', "spans": []}',
    '{"sentence": "s", "spans": [], "other": 1, "other": 2}',
    '{"sentence": "s", "spans": "alvorix"}',
    '{"sentence": "s", "spans": ["alvorix"]}',
    '{"sentence": "s", "spans": [null]}',
    '{"sentence": "s", "spans": [{"text": 7}]}',
    '{"sentence": "s", "spans": [{"text": "a"}, {"start": 1}]}',
    '{"sentence": "s", "spans": [{"text": "a", "start": "x"}], "end_mark": [1]}',
    '{"sentence": "s", "spans": []} trailing',
    '{"sentence": "s", "spans": []}]',
    '{"sentence": "s", "spans": []},{"sentence": "t", "spans": []}',
    '{"sentence": "s", "spans": []}\r\n{"sentence": "t", "spans": []}\n\nrest',
    '[{"sentence": "s", "spans": []}]',
    "{'sentence': 's', 'spans': []}",
    '{"Sentence": "s", "spans": []}',
    '  {"spans": [], "sentence": ""} ',
]

CSV_HEADER = "sentence|human_annotated_entities|baseline_predictions_cleaned"
CSV_RECORDS = [
    "plain|['a' 'b']|[a, b]",
    "\"two\nlines | \\\"quoted\\\" \\\\\"|\"['a'\n 'b']\"|['a', 'b']",
    '"ends in a backslash\\\\"|[a]|[b]',
    '"\n\nblank lines inside\n"|[a]|[b]',
    "back\\slash|[a]",
    "four|[a]|[b]|[c]",
    " padded | [a]|[a] ",
    "#no comment|[ ]|Sure: [a]",
    '""||',
    "||",
    " ",
    "",
    "β 𝛼|[β]|[]",
]

ENDPOINTS = [
    ("baseline_small", "baseline", "hub.small", 9, 100, True),
    ("baseline_large", "baseline", "hub.unregistered", None, None, False),
    ("tuned_small", "tuned", "lab.drug_extraction_ft_mini_1b", 2, 0, True),
    ("Tuned_spare", "tuned", "lab.drug_extraction_ft_mini_1b", 10, -5, True),
    ("distilled", "other", "hub.small", 10, 22_000, True),
]
PROMPTS = [
    ("standard", "\nList the pharmaceuticals; don't use {x}, \\ or 100% β.\n"),
    ("terse", ""),
]

VERSION_LABELS = [
    "1",
    "2",
    "9",
    "10",
    "007",
    "7",
    "+7",
    " 3 ",
    "0",
    "-5",
    "v3",
    "2.0",
    "",
    "4\n",
    "9" * 19,
]
EVENT_TYPES = [
    *(
        "CREATED",
        "STARTED",
        "STARTED",
        "UPLOADING",
        "completed",
        "heartbeat_failed",
        None,
    ),
    *["COMPLETED"] * 12,
    *("TRAIN_FAILED", "AN_EXCEPTION_OCCURRED"),
]
LOG_KEYS = [
    *[
        ("metric", key)
        for key in ("precision", "recall", "eval_loss", "eval_loss", "train_loss")
    ],
    *[
        ("param", key)
        for key in ("model", "learning_rate", "training_duration", "precision")
    ],
    *(("text", "model"), ("metric", "Precision")),
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "annotated_sentences": [
            _make_example(rng, example_id) for example_id in range(-20, 100)
        ],
        "annotation_lines": _make_annotation_lines(rng),
        "incoming_sentences": _add_duplicates(
            rng, [_make_incoming_sentence(rng, n) for n in range(80)]
        ),
        "model_replies": _add_duplicates(
            rng, [_make_call(rng, call_id) for call_id in range(1_800)]
        ),
        "stored_baseline": _results(rng),
        "baseline_exports": _make_exports(rng),
        "experiment_runs": [_make_run(rng, run_id) for run_id in range(80)],
        "run_logs": _add_duplicates(
            rng, [_make_log_entry(rng, log_id) for log_id in range(3_000)]
        ),
        "run_events": _add_duplicates(
            rng, [_make_event(rng, event_id) for event_id in range(350)]
        ),
        "model_versions": _make_versions(rng),
        "serving_endpoints": ENDPOINTS,
        "system_prompts": PROMPTS,
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _skewed_choice(rng, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _make_timestamp(rng, *step_seconds):
    seconds = rng.randrange(8) * rng.choice(step_seconds)
    return START_TIME + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 0, 1])
    )


def _make_sentence(rng):
    sentence, spans = rng.choice(["", "", " "]), []
    for word in rng.choices(NAMES + FILLERS, k=rng.choice([0, 1, 3, 5, 8, 14, 40])):
        if word in NAMES and rng.random() < 0.7:
            spans.append((len(spans), word, len(sentence), len(sentence) + len(word)))
        sentence += word + rng.choice(WHITESPACE)
    return sentence, spans


def _make_example(rng, example_id):
    sentence, spans = _make_sentence(random.Random(example_id))
    edge_case_spans = [
        None,
        (0, None, 0, 1),
        (0, "alvorix ", 0, 8),
        (0, "x", None, 2),
        (0, "", 2, 2),
    ]
    if rng.random() < 0.3:
        spans += rng.choices([*edge_case_spans, (0, "x", -1, 2**31 - 1), *spans], k=2)
    split = rng.choice(["train"] * 5 + ["test"] * 4 + ["validation", "Test"])
    return example_id, split, _maybe_null(rng, sentence), _maybe_null(rng, spans)


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _make_annotation_lines(rng):
    lines = EDGE_CASE_LINES * 3
    for _ in range(30):
        sentence, spans = _make_sentence(rng)
        record = {"spans": [{"text": span[1]} for span in spans], "sentence": sentence}
        lines.append(json.dumps(record, ensure_ascii=rng.random() < 0.5))
    splits = ["train", "train", "test", "test", "dev"]
    return [(line_id, rng.choice(splits), line) for line_id, line in enumerate(lines)]


def _make_incoming_sentence(rng, sentence_id):
    article_id = _maybe_null(rng, rng.randrange(5))
    published_at = _maybe_null(rng, _make_timestamp(rng, 3_600))
    return (
        sentence_id,
        article_id,
        published_at,
        _make_timestamp(rng, 60),
        _maybe_null(rng, _make_sentence(rng)[0] * 9),
    )


def _make_call(rng, call_id):
    example_id = _skewed_choice(rng, 1, [None, 999, *range(-20, 100)])
    endpoint = rng.choice(
        [*(row[0] for row in ENDPOINTS if row[0] != "Tuned_spare"), "retired"]
    )
    names = [
        span[1]
        for span in _make_sentence(random.Random(example_id or 0))[1]
        if rng.random() < 0.8
    ]
    names.insert(0, rng.choice(NAMES + names))
    valid_reply = (
        f"[{', '.join(names)}]"
        if endpoint.startswith("baseline")
        else json.dumps(names)
    )
    valid_reply = valid_reply.replace("\\ud835\\udefc", "𝛼")
    return (
        call_id,
        example_id,
        endpoint,
        rng.choice(["standard"] * 5 + ["terse", "terse", "Standard", None]),
        _make_timestamp(rng, 1, 1_800, 3_600, 86_400),
        _make_timestamp(rng, 1_800),
        rng.choice([200] * 6 + [429, 500]),
        rng.choice([None, -1, 0, 0, 0, 1, 70, 65_536, 1_800_000]),
        rng.choice([None, 5, 2**31 - 1]),
        rng.choice([None, 7, 2**31 - 1]),
        rng.choice(EDGE_CASE_REPLIES) if rng.random() < 0.3 else valid_reply,
    )


def _results(rng):
    candidates = [
        *NAMES,
        None,
        "",
        "' '",
        '"alvorix"',
        "sulfate",
        "δ-cetuxol",
        "dose",
        "zzz",
        "𝛼-golve",
    ]
    rows = []
    for result_id in range(120):
        example_id = _skewed_choice(rng, 1, [None, None, 999, *range(-20, 100)])
        sentence, spans = _make_sentence(random.Random(example_id or 0))
        ground_truth = [span[1] for span in spans] + rng.choice([[], [], [], [None]])
        predicted = rng.choices(candidates, k=rng.randrange(6))
        rows.append(
            (
                result_id,
                example_id,
                *(_maybe_null(rng, x) for x in (sentence, ground_truth, predicted)),
            )
        )
    return rows


def _make_exports(rng):
    texts = [
        None,
        CSV_HEADER,
        f"{CSV_HEADER}\n",
        "\n".join([CSV_HEADER, *CSV_RECORDS, CSV_HEADER]),
    ]
    for _ in range(8):
        texts.append(
            "\n".join([CSV_HEADER, *rng.choices(CSV_RECORDS, k=4)])
            + rng.choice(["", "\n"])
        )
    return [(index - 2, "../same_name.csv", text) for index, text in enumerate(texts)]


def _make_run(rng, run_id):
    other_experiments = [
        "/shared/baseline-comparison/2",
        "/Shared/baseline-comparison",
        "/teams/größe",
    ]
    return (
        run_id,
        _skewed_choice(
            rng, "/shared/baseline-comparison", [*other_experiments, f"/own/{run_id}"]
        ),
        rng.choice(["baseline", "Baseline", "ft-a", "ft-b", None]),
        _maybe_null(rng, rng.choice(["Mini-1B", "mini 1b", "Mini-1B ", "Órsa/𝛼 (2B)"])),
        _maybe_null(rng, rng.choice(["lab", "lab", "team"])),
        _make_timestamp(rng, 60),
        rng.choice(["active"] * 6 + ["deleted", "Active"]),
    )


def _make_log_entry(rng, log_id):
    values = [
        0.0,
        0.125,
        0.135,
        0.135,
        0.375,
        0.005,
        0.5,
        0.505,
        0.51,
        0.515,
        1.0,
        -0.5,
    ]
    return (
        log_id,
        _skewed_choice(rng, 1, range(85)),
        _make_timestamp(rng, 1_800),
        *rng.choice(LOG_KEYS),
        rng.choice([None, -70_000, 0, 1, 2, 3, 65_535, 65_536, 2**31 - 1]),
        rng.choice([*values, *values, None, NAN, INFINITY, -INFINITY]),
        _maybe_null(rng, rng.choice(["a", "a", "A"])),
    )


def _make_event(rng, event_id):
    timestamps = _make_timestamp(rng, 1_000, 0.5), _make_timestamp(rng, 60)
    return (
        event_id,
        _skewed_choice(rng, 1, range(85)),
        *timestamps,
        rng.choice(EVENT_TYPES),
        "not FAILED",
    )


def _make_versions(rng):
    labels_by_model = {
        "lab.drug_extraction_ft_mini_1b": VERSION_LABELS,
        "hub.small": VERSION_LABELS[:8],
        "team.drug_extraction_ft_mini_1b": ["-5", "v3"],
        "HUB.small": ["0"],
    }
    return [
        (model, label, _maybe_null(rng, rng.randrange(30)), _make_timestamp(rng, 60))
        for model, labels in labels_by_model.items()
        for label in labels
    ]
