"""Synthetic training data for the secret tagger, for use when no labelled data is available.

Corpus excerpts and generated source code provide the context. Random strings in common credential formats are
inserted as positives, and similar-looking non-secrets as hard negatives. None of the generated strings is a real
credential.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from wakeline.llm.secret_tagger import Example

# In the templates below, `<name:low-high>` expands to `low` to `high` random characters from the named alphabet.
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "sign": string.punctuation,
    "base64url": string.ascii_letters + string.digits + "-_",
}
# Credentials that are recognizable without context.
_PREFIXED_SECRET_TEMPLATES = (
    "AKIA<base32:16-16>",
    "ASIA<base32:16-16>",
    "AIza<base64url:35-35>",
    "ghp_<base62:36-36>",
    "glpat-<base62:20-20>",
    "sk_live_<base62:24-32>",
    "xoxb-<digit:11-13>-<digit:11-13>-<base62:24-24>",
    "eyJ<base62:17-33>.eyJ<base62:24-60>.<base64url:43-43>",
)
# Credentials that are only recognizable in context, and the key names and templates that provide it.
_UNPREFIXED_SECRET_TEMPLATES = (
    "<hex:16-64>",
    "<base62:10-48>",
    "<base64:40-40>",
    "<base64:22-42>==",
    "<upper:1-1><lower:4-8><digit:2-4>",
)
_SECRET_KEY_NAMES = (
    "password passwd pwd passphrase secret client_secret token auth_token api_key apiKey ACCESS_KEY credential"
).split()
_ASSIGNMENT_TEMPLATES = (
    "{name}={}",
    "{name}: {}",
    '{name} = "{}"',
    "{name}='{}'",
    '"{name}": "{}",',
    "export {name}={}",
    "--{name} {}",
)
_CONTEXT_TEMPLATES = (
    *_ASSIGNMENT_TEMPLATES,
    "the {name} is {}",
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.com/app",
)
# Hard negatives: strings that only resemble secrets, and non-sensitive config keys.
_HARD_NEGATIVE_TEMPLATES = (
    "<digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3>",
    "<digit:4-4>-<digit:2-2>-<digit:2-2>T<digit:2-2>:<digit:2-2>:<digit:2-2>Z",
    "+<digit:1-2> (<digit:3-3>) <digit:3-3>-<digit:4-4>",
    "<digit:1-19>",
    "v<digit:1-2>.<digit:1-2>.<digit:1-2>",
    "<lower:3-9>.<digit:1-3>@<lower:4-6><digit:0-1>.example.com",
    "https://example.org/<lower:3-9>/<digit:2-6>?page=<digit:1-2>",
    "<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    "<lower:3-8><upper:1-1><lower:3-8><upper:1-1><lower:3-8>()",
    "<lower:3-8>_<lower:3-8>_<digit:1-2>.<lower:2-3>",
    "<upper:2-12>",
    "<upper:2-4>-<upper:2-4> <digit:1-1>.<digit:1-1>",
    "<upper:0-1><lower:14-34>",
    "reset your password",
    "a secret token or key",
)
_NON_SECRET_KEY_NAMES = "name user host port id path version timeout date".split()
# Identifier and line templates for source code without secrets. `@` in a line is an identifier placeholder.
_IDENTIFIER_TEMPLATES = (
    "<lower:1-9>",
    "<lower:2-7>_<lower:2-7>",
    "_<lower:3-9>",
    "__<lower:3-7>__",
    "<upper:1-1><lower:2-8>",
    "<upper:1-4><lower:2-8><upper:1-1><lower:2-7>",
    "<upper:0-1><lower:2-7><upper:1-1><lower:2-7><upper:1-1><lower:2-7>",
    "<upper:0-1><lower:3-7><upper:1-1><lower:3-7><upper:1-1><lower:3-7><upper:1-1><lower:3-7>",
    "<upper:2-7>_<upper:2-7>",
    "<lower:2-6><digit:1-3>",
    "<upper:2-5><digit:1-4>-<digit:1-2>",
    "<digit:1-4>",
    "<upper:1-3><lower:1-4><digit:1-2>",
    "<upper:1-3><lower:1-3><digit:1-2><upper:1-1><lower:3-7>",
    "0x<hex:2-8>",
)
_CODE_LINE_TEMPLATES = (
    "class @(@):",
    "def @(@, @=@):",
    "from @ import @, @",
    "@ = @(@ + @)",
    "self.@ = @.@[@]",
    "raise @('@ @')",
    "@ = ['@', \"@\"]",
    "'@': '@',",
    "if (@ != @) { return @; }",
    "# @ @ @.",
    "{name} = @.@(@)",
    "{name}=None, @=@",
    "@<sign:1-2>@ <sign:1-3> @<sign:1-1>",
    "<sign:1-8>",
)


def generate_training_examples(
    excerpts: Sequence[Example], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` examples, each an excerpt (round-robin) or code with a synthetic string between its words."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        text, spans = excerpts[i % len(excerpts)] if excerpts else ("", [])
        if i % 3 == 2:
            text, spans = _generate_source_code(rng), []
        insertion_points = [
            match.end()
            for match in re.finditer(r"^|\s", text)
            if all(not start < match.end() < end for start, end in spans)
        ]
        offset, (prefix, secret, suffix) = rng.choice(
            insertion_points
        ), _generate_insertion(rng)
        insertion = prefix + secret + suffix + rng.choice([" ", " ", "\n", ". ", ", "])
        shifted_spans = [
            (
                (start, end)
                if end <= offset
                else (start + len(insertion), end + len(insertion))
            )
            for start, end in spans
        ]
        new_spans = (
            [(offset + len(prefix), offset + len(prefix) + len(secret))]
            if secret
            else []
        )
        examples.append(
            (text[:offset] + insertion + text[offset:], shifted_spans + new_spans)
        )
    return examples


def _generate_source_code(rng: random.Random) -> str:
    lines = "\n".join(rng.choices(_CODE_LINE_TEMPLATES, k=5)).replace(
        "{name}", rng.choice(_SECRET_KEY_NAMES)
    )
    return _fill_template(
        re.sub("@", lambda _: rng.choice(_IDENTIFIER_TEMPLATES), lines), rng
    )


def _generate_insertion(rng: random.Random) -> tuple[str, str, str]:
    """Return a random `(prefix, secret, suffix)` tuple. `secret` is empty for negative examples."""
    random_value = rng.random()
    if random_value < 0.15:
        return "", _fill_template(rng.choice(_PREFIXED_SECRET_TEMPLATES), rng), ""
    if random_value < 0.5:
        prefix, suffix = (
            rng.choice(_CONTEXT_TEMPLATES)
            .replace("{name}", rng.choice(_SECRET_KEY_NAMES))
            .split("{}")
        )
        return (
            prefix,
            _fill_template(
                rng.choice(
                    3 * _UNPREFIXED_SECRET_TEMPLATES + _PREFIXED_SECRET_TEMPLATES
                ),
                rng,
            ),
            suffix,
        )
    negative = _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
    return (
        (
            negative
            if random_value < 0.85
            else rng.choice(_ASSIGNMENT_TEMPLATES).format(
                negative, name=rng.choice(_NON_SECRET_KEY_NAMES)
            )
        ),
        "",
        "",
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match[str]) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    return re.sub(r"<(\w+):(\d+)-(\d+)>", expand_placeholder, template)
