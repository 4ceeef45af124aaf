"""Training data for an unlabelled corpus, generated by injecting synthetic entities into its text.

As in real text, each entity appears once with a cue phrase and may be mentioned again without one.
Negative examples look the same but never have a cue, so the tagger must rely on context and skip
edges to tell them apart.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.corpus import document_key, hash_sample, text_or_empty
from arpent.llm.skip_chain import STEM_CHARS, Span

# Cue phrase templates by entity kind; ``{}`` is the entity placeholder.
CUES = {
    "name": (
        "Mr {}",
        "Mr. {}",
        "Mrs {}",
        "Mrs. {}",
        "Ms {}",
        "Ms. {}",
        "Dr {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "my name is {}",
        "signed by {}",
        "written by {}",
        "Name: {}",
        "Author: {}",
        "Madame {}",
        "Monsieur {}",
        "Mme {}",
        "je m'appelle {}",
        "Herr {}",
        "Frau {}",
        "ich heiße {}",
        "Señor {}",
        "Señora {}",
        "me llamo {}",
    ),
    "address": ("lives at {}", "Address: {}", "deliver to {},", "{}", "{}."),
    "secret": (
        'token = "{}"',
        "token: {}",
        'api_key = "{}"',
        "API key {}",
        "secret={}",
        "Bearer {}",
        "password: {}",
        "password is {}",
        "password = '{}'",
        "Passwort: {}",
        "mot de passe : {}",
    ),
}
STREET_TYPES = ("Street", "Road", "Avenue", "Lane", "Boulevard", "Drive", "Square")
# Templates that give no indication of whether the value is an entity.
NEUTRAL_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{},",
    "{}.",
    '"{}"',
    "({})",
    "\n{}",
    "| {}",
    "{}!!",
    "version {}",
)


def _random_proper_noun(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 10))
    ).capitalize()


def _generate_entity(kind: str, rng: random.Random) -> tuple[str, list[str]]:
    """Generate a random entity and the variants to use for its other mentions."""
    if kind == "name":
        parts = [_random_proper_noun(rng) for _ in range(rng.randint(1, 2))]
        inflected = [part + "s" for part in parts[-1:] if len(part) >= STEM_CHARS]
        return " ".join(parts), [" ".join(parts), *parts, parts[-1], *inflected]
    if kind == "address":
        return (
            f"{rng.randint(1, 300)} {_random_proper_noun(rng)} {rng.choice(STREET_TYPES)}",
            [],
        )
    letters = rng.choice(
        ["abcdef", "ABCDEF", string.ascii_lowercase, string.ascii_letters]
    )
    body = rng.choices(letters + string.digits, k=rng.choice([8, 12, 20, 38]))
    secret = "".join([*body, rng.choice(string.digits), rng.choice(letters)])
    return secret, [secret]


def _inject_entities(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert entities and negative examples between words; return the text and entity spans."""
    insertions = []
    for kind in rng.choices(["name", "name", "address", "secret"], k=rng.randint(1, 3)):
        entity, variants = _generate_entity(kind, rng)
        insertions.append((rng.choice(CUES[kind]), entity, kind))
        mentions = (
            rng.choices(variants, k=rng.choice([0, 1, 2, 3, 8])) if variants else []
        )
        insertions += [
            (rng.choice(NEUTRAL_TEMPLATES), mention, kind) for mention in mentions
        ]
    for kind in rng.choices(["name", "name", "secret"], k=rng.randint(1, 3)):
        negatives = rng.choices(
            _generate_entity(kind, rng)[1], k=rng.choice([1, 1, 2, 4, 16])
        )
        negatives.append(str(rng.randrange(10 ** rng.randint(1, 18))))
        insertions += [
            (rng.choice(NEUTRAL_TEMPLATES), negative, None) for negative in negatives
        ]

    segments = [("{}", word, None) for word in excerpt.split(" ")]
    for template, value, kind in insertions:
        # Append a filler word so that two insertions are never adjacent.
        padded_template = f"{template} {_random_proper_noun(rng).lower()}"
        segments.insert(rng.randint(0, len(segments)), (padded_template, value, kind))
    text, spans = "", []
    for template, value, kind in segments:
        if kind:
            start = len(text) + template.index("{}")
            spans.append(Span(kind, start, start + len(value)))
        text += template.format(value) + " "
    return text, spans


def generate_synthetic_examples(
    documents: DataFrame,
    *,
    examples: int = 1_000,
    excerpt_chars: int = 500,
    seed: int = 42,
) -> tuple[list[str], list[list[Span]]]:
    """Generate training texts and entity spans for ``SkipChainTagger.fit``.

    Uses a hash-based sample of at most ``examples`` documents, truncated to ``excerpt_chars``.
    Excerpts that already contain a cue are dropped, since the entity after it would be labelled as
    plain text. Other existing entities stay unlabelled, so prefer real annotations if available.
    """
    sampled_df = hash_sample(
        documents.select("doc_id", "text"), document_key(), examples
    )
    excerpts = sampled_df.select(
        F.make_valid_utf8(F.left(text_or_empty(), F.lit(excerpt_chars)))
    )
    cue_prefixes = {
        cue.partition("{}")[0] for cues in CUES.values() for cue in cues
    } - {""}
    has_cue = re.compile(rf"(?i)\b(?:{'|'.join(map(re.escape, cue_prefixes))})").search
    sample = [excerpt for (excerpt,) in excerpts.collect() if not has_cue(excerpt)] or [
        ""
    ]
    rng = random.Random(seed)
    texts, spans = zip(
        *(_inject_entities(sample[i % len(sample)], rng) for i in range(examples))
    )
    return list(texts), list(spans)
