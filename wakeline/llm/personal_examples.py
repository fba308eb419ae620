"""Synthetic training examples for the personal data tagger, for use when no labelled data is available.

Corpus excerpts provide the background text. Random names, addresses and numbers are inserted into them, both
with context cues and as repeat mentions without cues. Similar-looking negative examples are inserted the same way.
None of the generated values is real personal data.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from wakeline.llm.personal_tagger import Example

# Template syntax: `#` is a digit, `?` an uppercase letter, `{Name}` and `{name}` a random word, `{sign}` punctuation,
# `/` a newline and `(a|b)` a choice. `[...]` marks personal data, and `<...>` a part that may be mentioned again.
_PERSON = "[(<{Name}>|{Name} <{Name}>|<{Name}> {Name}|{Name} ?. <{Name}>|{Name} <{Name}>-{Name})]"
_FULL_NAME = "[({Name} <{Name}>|<{Name}> {Name}|{Name} ?. <{Name}>)]"
_STREET = "(Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Terrace)"
_PHONE = "(###-###-####|{area} ###-####|0## #### ####|0### #######|0# ## ## ## ##|###.###.####)"
_PERSONAL_TEMPLATES = {
    "person": (
        f"(|Dear |with |to )(Mr|Mrs|Ms|Dr|Prof)(. | ){_PERSON}",
        f"(Miss|Sir|Professor|Doctor|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr.|Sra.) {_PERSON}",
        f"(Dear|Hi|Hello|Lieber|Liebe|Cher|Estimado) {_PERSON},",
        f"((My|my|her|his) name is|ich heiße|je m'appelle|me llamo) {_PERSON}",
        f"(Name|Full name|Author|Patient|Customer|Contact|Signed|Attn): {_FULL_NAME}",
        f"(Written|written|signed|Posted|Contributed|reported) by {_FULL_NAME}",
        f"(Regards|Sincerely|Best regards|Best wishes),( |/){_PERSON}",
        f"{_FULL_NAME} (said|wrote|was born)",
    ),
    "address": (
        f"(|at |to |Address: )[(#|##|###|####) {{Name}} (||{{Name}} ){_STREET}]",
        "(|in der )[{Name} (Straße|Weg|Allee|Platz) (#|##|###)]",
        "(|au )[(#|##|###) (rue|avenue|boulevard) {Name}]",
        "(|en )[(Calle|Avenida) {Name} (#|##|###)]",
        "[PO Box (###|####)]",
    ),
    "contact": (
        f"(Tel|Tel.|Tel:|Phone:|phone|Mobile:|Fax:|call|call me (at|on)|Telefon:) [{_PHONE}]",
        "[(###-###-####|{area} ###-####)]",
        "[+(#|##) (### ### ####|{area} ###-####|## #### ####)]",
        "[{name}(|.{name}|.##)@{name}(|#).(com|org|net|example.com)]",
        "[{name} (at|AT) {name} (dot|DOT) (com|org|net)]",
    ),
    "identifier": (
        "(|SSN |SSN: |social security number )[###-##-####]",
        "(passport|Passport|account|Account|licence|tax) (number|number is|number:|no.|ID|ID:) "
        "[<(|?|??)######(|#|##|###|####)>]",
        "(IBAN|IBAN:) [(<??####################>|??## #### #### #### #### ##)]",
        "(born on|date of birth|date of birth:|DOB|DOB:) [(19##-0#-1#|1#.0#.19##|0#{slash}1#{slash}19##)]",
        "[(1##|##).##.(1##|#).##]",
    ),
}
_NON_PERSON_ENTITY = "(<{Name}>|<{Name}> {Name}|{Name} {Name} <{Name}>)"
_NEGATIVE_TEMPLATES = (
    f"(|in |at |from |to |the |The |a |of |on |with |by |is |and |for |Title: |Type: |Note: |Error: ){_NON_PERSON_ENTITY}",
    f"{_NON_PERSON_ENTITY}( Inc.| Ltd| License| Foundation| University| River| is| was| has|, {{Name}}|-{{Name}}| ?. {{Name}})",
    "(|{name}|{name} |#)(|{sign}|{sign} ){sign}(|| )<({Name}|{Name}|{Name}{Name}|?|???)>(|{sign}|{sign}{sign}| {sign})",
    "(version|Version|page|Chapter|Figure|Table|{Name}|in|since|Copyright|port|about|at|number|ID|no.) "
    "(#|##|###|<19##>|<20##>|#.#|#.##.#|#,###|<######>)(| {Name}| {Name} {Name})",
    "(order|Order|invoice|ISBN|build|issue|serial) (|number |no. )(<(|?|??)######(|#|##)>|###-#-###-#####-#)",
    "(|on |Date: )(20##-0#-1#|1#.0#.20##|##:##:##|## {Name} 20##|{Name} ##, 19##|19##-20##|# # ## ### #)",
    "(<#########>|<#############>|<################>|####-####-####-####|#.######|0x##??|$#,###.##)",
    "(class|def|import|return|raise|new|except) (<{Name}>|<{Name}{Name}>|{name}_{name})(:|.{name}|, {Name}|)",
    "({name}|name|self.{name}|???_????) (=|==|+=) (<{Name}>|'{Name}'|\"{Name} {name}\"|###|{name}.{Name}|None)",
    "(https:{slash}{slash}{name}.org{slash}{Name}{slash}####|@{name}|{name}.{name}.{name}|<???>|<????????>)",
    "(token|key|hash|password)(=|: | )<(????????????????????|#{name}##{name}#{name}###|{Name}#{Name}##)>",
    "({Name}|{name})(.|,|!|:)( |/){Name}",
    "(|from |on |http:{slash}{slash})(|www.|{name}.){name}.(com|org|net)(|{slash}{name})",
    "{name} (at|on|by|is|no|was|me|dot|net) {name} (|at |on |is )({name}|#|{sign} #)",
    "({name}|#|###){sign}(| )({name}|#|##|###|####){sign}(| )({name}|##|###|)(|{sign}|{sign}{name})",
    "{name}(.|_|{sign}){name}(.|_|{sign}){name}{sign}",
    "(Hello|Hi|Dear) (World|world|there|All|all|customer)",
    "({name} |{name}_|{name}.|the )name is <{Name}>",
    "(the street|a road|the name is|my name|call me|written by|look at|he said|the author|a phone|an account)",
)
# Names formatted as in the personal data templates, but without the context cue.
_HARD_NEGATIVE_TEMPLATES = (
    "(|a |{name} )({Name}|{NAME})",
    "({Name} {Name}|{NAME} {Name}|{NAME} {NAME}|{Name} {Name} {Name} {Name})(| was| Was)",
    f"({{name}}|{{Name}})(, |,/|: |. | is | name is | by ){_NON_PERSON_ENTITY}",
)

_CASE_TRANSFORMS = {"{name}": str.lower, "{Name}": str.capitalize, "{NAME}": str.upper}
_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_uppercase,
    "{sign}": string.punctuation + ".,-'\"(" * 3,
}
_BRACKETS = str.maketrans("[]<>", "⟦⟧⟨⟩")
"""Maps template brackets to sentinel characters that no placeholder can generate."""
_SYLLABLES = [
    onset + vowel + coda
    for onset in ("", *"b ch d f g h j k l m n p r s sch t th v w y z".split())
    for vowel in ("a", "e", "i", "o", "u", "ia", "é")
    for coda in ("", "", "l", "n", "r", "s")
]


def generate_training_examples(
    excerpts: Sequence[Example], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate examples by cycling through `excerpts`, adding two personal entities and several negatives to each."""
    rng, examples = random.Random(seed), []
    for i in range(n_examples):
        templates = [
            (label, rng.choice(_PERSONAL_TEMPLATES[label]))
            for label in ("person", rng.choice([*_PERSONAL_TEMPLATES][1:]))
        ]
        negatives = (
            *_HARD_NEGATIVE_TEMPLATES,
            *rng.choices(_NEGATIVE_TEMPLATES[:3], k=2),
            *rng.choices(_NEGATIVE_TEMPLATES, k=2),
        )
        templates += [(None, template) for template in negatives]
        mentions = [
            (label, mention)
            for label, template in templates
            for mention in _generate_mentions(_fill_template(template, rng), rng)
        ]
        examples.append(
            _insert_mentions(
                excerpts[i % len(excerpts)] if excerpts else ("", []), mentions, rng
            )
        )
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match[str]) -> str:
        if match[0] in _CASE_TRANSFORMS:
            return _CASE_TRANSFORMS[match[0]](
                "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
            )
        replacements = {
            "/": "\n",
            "{slash}": "/",
            "{area}": f"({rng.randint(200, 999)})",
        }
        return replacements.get(match[0]) or rng.choice(_ALPHABETS[match[0]])

    while "(" in template:
        template = re.sub(
            r"\(([^()]*)\)", lambda match: rng.choice(match[1].split("|")), template
        )
    return re.sub(r"\{\w+\}|[#?/]", fill_placeholder, template.translate(_BRACKETS))


def _generate_mentions(rendered: str, rng: random.Random) -> list[str]:
    """Return the full mention of an entity, plus up to two repeat mentions without context cues."""
    repeat_match = re.search("⟨(.*)⟩", rendered)
    is_personal = "⟦" in rendered
    n_repeats = rng.choice([0, 0, 0, 1, 2]) if repeat_match else 0
    repeats = [
        repeat_match[1].upper() if rng.random() < 0.15 else repeat_match[1]
        for _ in range(n_repeats)
    ]
    return [
        re.sub("[⟨⟩]", "", rendered),
        *(f"⟦{word}⟧" if is_personal else word for word in repeats),
    ]


def _insert_mentions(
    excerpt: Example, mentions: Sequence[tuple[str | None, str]], rng: random.Random
) -> Example:
    """Insert each mention at a random word boundary in the excerpt and update the labelled spans."""
    text, spans = excerpt
    boundaries = [
        match.end()
        for match in re.finditer(r"^|\s", text)
        if all(not start < match.end() < end for _, start, end in spans)
    ]
    positions = sorted(rng.choices(boundaries, k=len(mentions)), reverse=True)
    for pos, (label, mention) in zip(positions, rng.sample(mentions, len(mentions))):
        insertion = re.sub("[⟦⟧]", "", mention) + rng.choice(
            [" ", " ", " ", "\n", ". ", ", "]
        )
        text, shift = text[:pos] + insertion + text[pos:], len(insertion)
        spans = [
            (kind, start, end) if end <= pos else (kind, start + shift, end + shift)
            for kind, start, end in spans
        ]
        if label:
            spans.append(
                (label, pos + mention.index("⟦"), pos + mention.index("⟧") - 1)
            )
    return text, spans
