"""Synthetic training examples for the secret tagger, since no corpus has labeled secrets.

Random values in common credential formats are injected into real passages, along with similar
non-secret values as hard negatives. None of the values is a real credential.
"""

import random
import re
import string
from collections.abc import Sequence

Example = tuple[str, list[tuple[int, int]]]

# In the templates below, {m20} expands to 20 random characters from alphabet m, {w} to a word
# and {W} to a capitalized word.
_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "l": string.digits + string.ascii_lowercase,
    "u": string.digits + string.ascii_uppercase,
    "m": string.digits + string.ascii_letters,
    "b": string.digits + string.ascii_letters + "+/",
    "s": string.digits + string.ascii_letters + "-_",
}
_KNOWN_SECRET_TEMPLATES = (
    "AKIA{u16}",
    "ASIA{u16}",
    "AIza{s34}{m1}",
    "ghp_{m36}",
    "glpat-{m20}",
    "hf_{m34}",
    "sk-{m48}",
    "sk_live_{m24}",
    "xoxb-{d12}-{d13}-{m24}",
    "eyJ{m33}.eyJ{s60}.{s42}{m1}",
    "{m1}{b62}{m1}",
    "{m40}",
)
_GENERIC_SECRET_TEMPLATES = (
    "{h18}",
    "{h40}",
    "{l12}",
    "{l24}",
    "{m10}",
    "{m16}",
    "{m32}",
    "{W}{d4}",
    "{w}{d2}{W}",
)
_SECRET_CONTEXT_TEMPLATES = (
    "password=%s",
    "DB_PASSWORD=%s",
    "pwd: %s",
    "passphrase = '%s'",
    "the password is %s",
    'token = "%s"',
    '"accessToken": "%s",',
    "client_secret: %s",
    "credentials=%s",
    "api_key=%s",
    "private_key: '%s'",
    "X-Api-Key: %s",
    "Authorization: Bearer %s",
    "--password %s",
    "postgres://{w}:%s@{w}.example.com/{w}",
    "https://{w}:%s@example.org",
)
_NON_SECRET_TEMPLATES = (
    "{h8}-{h4}-{h4}-{h4}-{h12}",
    "id={h8}-{h4}-{h4}-{h4}-{h12}",
    "commit {h10}",
    "checksum: {h16}",
    "{d4}-{d2}-{d2}T{d2}:{d2}:{d2}Z",
    "{d16}",
    "+1 ({d3}) {d3}-{d4}",
    "{d3}.{d2}.{d3}.{d1}",
    "version = {d1}.{d2}.{d1}",
    "{w}.{d2}@{w}{d1}.example.com",
    "https://{w}.example.com/{w}/{d4}?{w}={w}",
    "/usr/{w}/{w}{d2}/{w}_{w}.txt",
    "{w}{W}{W}({w}, {d2});",
    "{W}{W}{W}{W}",
    "{W}{w}{w} {W}{w} {w}{w}{w}",
    '{w} = "{w}"',
    "{w}: {d4}",
    "name={W}{d2}",
    "{u6}",
    "password=${DB_PASSWORD}",
    "password = None",
    "token: <your token>",
    'api_key = os.environ["API_KEY"]',
    "the password is {w}",
    "a secret {w} and a key {w}",
    "token_length = {d2}",
)
_FILLER_WORDS = (
    "account build server value request market green report simple window".split()
)


def generate_synthetic_examples(
    passages: Sequence[Example], count: int
) -> list[Example]:
    """Cycle through passages, injecting a secret or non-secret value. Existing spans are kept."""
    rng = random.Random(0)
    return [_inject_value(*passages[i % len(passages)], rng) for i in range(count)]


def _inject_value(
    passage: str, spans: list[tuple[int, int]], rng: random.Random
) -> Example:
    words = re.findall(r"\b[a-z]{3,9}\b", passage) + _FILLER_WORDS

    def render(template: str) -> str:
        def expand_placeholder(placeholder: re.Match) -> str:
            if placeholder[1] in "wW":
                word = rng.choice(words)
                return word.title() if placeholder[1] == "W" else word
            return "".join(
                rng.choices(_ALPHABETS[placeholder[1]], k=int(placeholder[2]))
            )

        return re.sub(r"\{(\w)(\d*)\}", expand_placeholder, template)

    if rng.random() < 0.5:
        prefix = render(rng.choice(_NON_SECRET_TEMPLATES))
        secret = ""
        suffix = ""
    elif rng.random() < 0.35:
        prefix = ""
        secret = render(rng.choice(_KNOWN_SECRET_TEMPLATES))
        suffix = ""
    else:
        prefix, suffix = render(rng.choice(_SECRET_CONTEXT_TEMPLATES)).split("%s")
        secret = render(
            rng.choice(_GENERIC_SECRET_TEMPLATES * 3 + _KNOWN_SECRET_TEMPLATES)
        )

    positions = (
        [0, len(passage)]
        if spans
        else [0, *(match.end() for match in re.finditer(" |$", passage))]
    )
    insert_at = rng.choice(positions)
    before_secret = passage[:insert_at] + rng.choice("  \n") + prefix
    text = (
        before_secret
        + secret
        + suffix
        + rng.choice([" ", " ", "\n", ". ", ", "])
        + passage[insert_at:]
    )
    shift = 0 if insert_at else len(text) - len(passage)
    shifted_spans = [(start + shift, end + shift) for start, end in spans]
    return text, shifted_spans + [
        (len(before_secret), len(before_secret) + len(secret))
    ] * bool(secret)
