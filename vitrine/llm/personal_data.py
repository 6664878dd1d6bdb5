"""Personal data in texts by weak supervision.

Exact patterns find e-mail and IP addresses, card and phone numbers. Looser
patterns propose further spans, such as local phone numbers. Three labelers
vote on every candidate: its form, a gazetteer of words that name or address
people, and the cue word before it. How far each labeler can be trusted is
estimated from their agreement alone, by expectation-maximisation over all
candidates, and a classifier trained on the outcome decides on the proposals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.spans import Span, Taken, card_numbers, emails, ip_addresses, phone_numbers, scan_texts
from vitrine.llm.storage import stored

BASE_KINDS = ("email", "ip", "card", "phone")
#: Looser forms, each with a strict one that its form labeler asks for.
LOOSE = {
    "local_phone": (
        # Three groups as in North America and Spain; pairs as in France and Spain; a German area code and number.
        re.compile(
            r"(?<![\w+.-])(?:\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}|[0-9]{2,3}(?:[\x20.-][0-9]{2}){3,4}"
            r"|\(?0[1-9][0-9]{1,4}\)?[\x20/-]{1,3}[0-9]{4,9})(?![\w-])"
        ),
        re.compile(
            r"\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}|[6-9][0-9]{2}(?:[\x20.-][0-9]{3}){2}|[6-9][0-9]{2}(?:[\x20.-][0-9]{2}){3}"
            r"|0[1-9](?:[\x20.-][0-9]{2}){4}|\(?0[1-9][0-9]{1,4}\)?[\x20/-]{1,3}[0-9]{4,9}"
        ),
    ),
    "personal_id": (
        re.compile(r"(?<![\w-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![\w-])"),
        re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    ),
    "hidden_email": (
        re.compile(r"(?<![\w.-])[\w.-]{1,64}\x20?[(\[]at[)\]]\x20?[\w-]{1,64}(?:\x20?[(\[]dot[)\]]\x20?[\w-]{1,24})+"),
        re.compile(r"[a-z0-9.-]+\x20?[(\[]at.*(?:com|org|net|edu|de|fr|es|uk)"),
    ),
}
#: Names are proposed after a form of address, which is not part of the span.
_ADDRESS = r"(?i:mrs?|ms|miss|dr|prof|herrn?|frau|mme|madame|monsieur|señora?|sra?)"
_NAME = r"[A-ZÀ-ÖØ-Þ][^\W\d_]{1,30}(?:[-'’][^\W\d_]{2,30}){0,2}"
_NAMES = rf"{_NAME}(?:\x20{_NAME}){{0,2}}"
LOOSE["name"] = (re.compile(rf"\b{_ADDRESS}\.?\x20({_NAMES})"), re.compile(_NAMES))
KINDS = (*BASE_KINDS, *LOOSE)

#: Words next to which a number or address belongs to a person.
GAZETTEER = frozenset("mr mrs ms miss dr prof herr herrn frau mme madame monsieur sr sra señor señora mother father wife husband son daughter patient customer employee".split())
#: Cue words that announce personal data, and those that announce other numbers.
CUES = frozenset("phone tel telephone mobile cell fax call telefon anruf rufnummer téléphone appelez teléfono llame móvil email e-mail mail contact reach card visa mastercard ip address ssn id born".split())
COUNTER_CUES = frozenset("version release isbn issn order invoice article section page part model serial size price total build".split())

_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")

#: The labelers: a vote is 1 for, -1 against, 0 for none.
VOTES = ("form", "near", "cue")


def base_spans(text: str) -> list[Span]:
    return [
        *(emails(text) if "@" in text else ()), *ip_addresses(text), *card_numbers(text),
        *(phone_numbers(text) if "+" in text else ()),
    ]


def candidates(text: str) -> Iterator[tuple[str, int, int, int, int, int]]:
    """Base spans by kind, then proposals that overlap none of them nor each other."""
    found = base_spans(text)
    sure, taken = len(found), Taken(found)
    for kind, (loose, _) in LOOSE.items():
        for m in loose.finditer(text):
            span = m.span(m.lastindex or 0)
            if taken.free(*span):
                taken.add(*span)
                found.append((kind, *span))
    for k, (kind, start, end) in enumerate(found):
        before = [w.lower() for w in _WORD.findall(text[max(0, start - 40) : start])][-4:]
        after = [w.lower() for w in _WORD.findall(text[end : end + 24])][:2]
        form = 1 if k < sure or LOOSE[kind][1].fullmatch(text, start, end) else -1
        near = 1 if GAZETTEER.intersection(before) or GAZETTEER.intersection(after) else 0
        cue = next((1 if w in CUES else -1 for w in reversed(before) if w in CUES or w in COUNTER_CUES), 0)
        yield kind, start, end, form, near, cue


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """P(personal) for each combination of votes, without any true label.

    The model gives each labeler a distribution of votes for personal and for
    other spans. It starts from the majority and is refined by
    expectation-maximisation; one pseudo-count keeps every vote possible.
    """
    belief = np.clip(0.5 + 0.25 * votes.sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        sides = []
        for weight in (belief * counts, (1 - belief) * counts):
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            tables = [np.array([weight[votes[:, j] == v].sum() + 1 for v in (-1, 0, 1)]) for j in range(votes.shape[1])]
            sides.append(np.log(prior) + sum(np.log(t / t.sum())[votes[:, j] + 1] for j, t in enumerate(tables)))
        belief = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -30, 30)))
    return belief


def train_classifier(features: np.ndarray, belief: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic regression on soft labels; ``features`` has one row per combination, weighted by ``counts``."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, share = np.zeros(x.shape[1]), np.sqrt(counts) / max(np.sqrt(counts).sum(), 1e-9)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += 2.0 * (x.T @ (share * (belief - p)) - 1e-3 * weights)
    return weights


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", cut: float = 0.5) -> DataFrame:
    """``key`` and ``spans`` (kind, start, end in code points) for every row, by kind, then start.

    Spans of the exact patterns always stay; proposals stay when the
    classifier gives them at least the probability ``cut``. NULL and empty
    texts have no spans. Texts are scanned once and whole; the candidates are
    kept in a stored table. The driver sees one count for each combination of
    kind and votes, at most 27 a kind.
    """
    scanned = stored(scan_texts(docs, candidates, key, text, ("start", "end", *VOTES)), "candidates")
    combinations = scanned.select(F.explode("spans").alias("s")).groupBy("s.kind", *(f"s.{v}" for v in VOTES)).count().collect()
    likely = []
    if combinations:
        cast = np.array([[r[v] for v in VOTES] for r in combinations])
        counts = np.array([r["count"] for r in combinations], dtype=float)
        kinds = np.array([[r["kind"] == k for k in LOOSE] for r in combinations], dtype=float)
        features = np.column_stack([cast, kinds])
        weights = train_classifier(features, estimate_reliability(cast, counts), counts)
        chance = 1 / (1 + np.exp(-(weights[0] + features @ weights[1:])))
        likely = [(r["kind"], *(r[v] for v in VOTES)) for r, p in zip(combinations, chance) if p >= cut]
    accepted = [":".join(map(str, row)) for row in likely if row[0] in LOOSE]
    stays = lambda s: s["kind"].isin(*BASE_KINDS) | F.concat_ws(":", s["kind"], *(s[v] for v in VOTES)).isin(accepted)
    rank = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(
        F.transform(
            F.filter("spans", stays),
            lambda s: F.struct(F.array_position(rank, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    return scanned.select(key, F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
