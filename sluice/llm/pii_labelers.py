"""PII type definitions, candidate span extraction and labelling functions for weak supervision."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

FOR, ABSTAIN, AGAINST = 1, 0, -1
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3

# RE2 prefilter: every candidate contains a match, so texts without one can be skipped.
ANY_CANDIDATE = (
    r"[0-9@]|[\[(](?i:at)[\])]|(?i: dot )|:[a-fA-F]*:|\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}"
)

# Gazetteers: common given names, card issuer prefixes, country calling codes, top-level domains,
# and capitalised words and mailbox names that do not refer to a person.
_GIVEN_NAMES = """
    adam ahmed alice ana andrea andreas anna anne antonio barbara carlos carmen catherine charles
    claire daniel david elena elizabeth emily emma fatima francisco françois george hans helen
    isabel ivan james jane javier jean jennifer john jorge josé joseph juan julia klaus laura linda
    lucía luis manuel maria marie mark martin mary maría michael miguel mohammed monika nicolas olga
    patricia paul pedro peter pierre priya richard robert sabine sarah sophie stefan susan thomas
    ursula wei william wolfgang
""".split()
_ISSUERS = r"2[2-7]|3[04-8]|4|5[1-5]|6011|62|65"
_CALLING_CODES = r"1|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]"
_TOP_LEVEL_DOMAINS = (
    "at au be ca ch com de edu es eu fr gov in info io it mx net nl org uk us".split()
)
_NON_PERSON_WORDS = """
    airport avenue bank church college company corporation foundation gmbh hospital hotel inc
    institute library licence license ltd museum noreply park postmaster road school square street
    university webmaster
""".split()
# Words that are capitalised at the start of a sentence or in a heading but are not part of a name.
_NAME_STOPWORDS = frozenset("""
    agency and board committee contact council customer dear department der die for from group in
    las les los ministry office our sales service services support team the this us your
    """.split())

# Company name suffixes and place name prefixes.
_COMPANY_SUFFIXES = frozenset("""
    airlines airways associates bancorp brothers capital chemicals communications consulting corp
    electric electronics energy enterprises entertainment financial foods holdings industries
    insurance international laboratories labs logistics media mining motors networks partners
    petroleum pharmaceuticals publishing resources securities software solutions studios systems
    technologies telecom ventures
    """.split())
_PLACE_PREFIXES = frozenset(
    "cape east fort lake mount new north port south united west".split()
)

# Context that directly precedes or follows a person's name, regardless of the name itself.
_NAME_LEFT_CONTEXT = regex.compile(
    r"(?ir)\b(?:(?:approved|edited|posted|prepared|reviewed|signed|translated|written) by"
    r"|(?:geschrieben|unterzeichnet) von|(?:écrit|signé) par|(?:escrito|firmado) por"
    r"|(?:attn|auteur|author|autor|patient):?|(?:cheers|cordialement|sincerely|thanks),"
    r"|according to|colleague|contact:?|contactez|spoke (?:to|with)|thanks to)\s+\Z"
)
_NAME_RIGHT_CONTEXT = regex.compile(
    r",? (?:a déclaré|dijo|Jr|MD|PhD|replied|sagte|said|says|told|was born|who|wrote)\b"
    r"|, (?:aged )?\d\d,| [<(][\w.+-]+@"
)

# Context words indicating that the following number is not PII.
_NEGATIVE_CUES = frozenset(
    "build doi firmware invoice isbn order release section serial sku tracking v version".split()
)
# False positives: dates, years, decimals, a repeated digit or word, loopback addresses and netmasks.
_LOOKALIKE = regex.compile(
    r"\d{4}[-/.]\d\d?[-/.]\d\d?\b.*|\d\d?[-/.]\d\d?[-/.]\d{4}\b.*|((19|20)\d\d\W*)+|\d+\.\d+"
    r"|\W*(?<digit>\d)(\W*\g<digit>)+|(?<word>\w+) \g<word>|(0|127|255)\.[\d.]+"
)
# Phone numbers without a country code, which are easily confused with other numbers.
_NATIONAL_PHONE = r"(1\W)?\(?\d{3}\W{1,2}\d{3}\W\d{4}|\(?0\d{1,4}(\W{1,2}\d{2,8}){1,4}"
_WORD = regex.compile(r"\p{L}+")


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ip(value: str) -> bool:
    if ":" not in value:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False


class PiiType(NamedTuple):
    """Detection rules for one PII type.

    Valid ``base`` matches are always reported, while ``wider`` matches are only candidates.
    ``layout`` matches the standard format, ``known`` is the gazetteer pattern, and ``cues`` lists
    context words that typically precede a value.
    """

    base: str | None
    wider: str
    is_valid: Callable[[str], bool]
    layout: str | None
    known: str | None
    cues: str


_AT = r"(?:\ ?[\[(]at[\])]\ ?)"
_DOT = r"(?:\ ?[\[(]dot[\])]\ ?|\ dot\ )"

# (*SKIP) resumes a failed search after the consumed run, keeping matching linear on long runs.
PII_TYPES = {
    "email": PiiType(
        base=r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        wider=rf"(?i)[a-z0-9._%+-]+(*SKIP)(?:{_AT}[a-z0-9-]+(?:(?:\.|{_DOT})[a-z0-9-]+)+"
        rf"|(?:\ at\ |@)[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)+)",
        is_valid=bool,
        layout=r".+\W[A-Za-z]{2,}",
        known=rf".+\W(?i:{'|'.join(_TOP_LEVEL_DOMAINS)})",
        cues="contact correo courriel email mail reach write",
    ),
    "ip": PiiType(
        base=r"[0-9]+(*SKIP)(?:\.[0-9]+){3}",
        wider=r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}\b",
        is_valid=_is_ip,
        layout=r"[\d.]+|[2-3f][0-9a-f]{3}:.+",
        known=None,
        cues="address adresse client host ip ipv server",
    ),
    "card": PiiType(
        base=r"[0-9](?:[ -]?[0-9])+",
        wider=r"(?<![0-9])[0-9]{4}(?<gap>[ .-]?)[0-9]{4}(?:\g<gap>[0-9]{4}){2}(?![0-9])",
        is_valid=_is_card,
        layout=r"\d{15,16}|\d{4}(\W\d{4}){3}|\d{4}\W\d{6}\W\d{5}",
        known=rf"({_ISSUERS}).+",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    "phone": PiiType(
        base=r"\+[0-9][ ().0-9-]+[0-9]",
        wider=r"(?:\+1 )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}\b|\(?[0-9](?:\)?[ ./-]?[0-9]){6,}",
        is_valid=_is_phone,
        layout=r"\+.+",
        known=rf"(\+|00)({_CALLING_CODES}).+",
        cues="appelez call cell fax handy mobile phone tel telefon telephone teléfono téléphone",
    ),
    "name": PiiType(
        base=None,
        wider=r"\p{Lu}\p{Ll}+ (?=(?<rest>\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?))",
        is_valid=bool,
        layout=None,
        known=rf"(?i:{'|'.join(_GIVEN_NAMES)}) .+",
        cues="dear dr frau herr madame mme monsieur mr mrs ms name prof regards señor señora",
    ),
}


class Candidate(NamedTuple):
    """A candidate PII span, with code point offsets and surrounding context."""

    kind: str
    start: int
    end: int
    is_valid: bool
    is_base: bool
    value: str
    before: str
    after: str

    def words_before(self) -> list[str]:
        """Return the last few words before the span, lowercased."""
        return _WORD.findall(self.before.lower())[-_CONTEXT_WORDS:]

    def words_after(self) -> list[str]:
        """Return the first few words after the span, lowercased."""
        return _WORD.findall(self.after.lower())[:_CONTEXT_WORDS]


def candidates(text: str, base_only: bool = False) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each pattern, including invalid ones."""
    for name, pii_type in PII_TYPES.items():
        seen = set()
        for pattern in filter(
            None, [pii_type.base] if base_only else [pii_type.base, pii_type.wider]
        ):
            for match in regex.finditer(pattern, text):
                # Names may overlap, so their second word is captured in a lookahead.
                start = match.start()
                end = match.end("rest" if name == "name" else 0)
                if (start, end) not in seen:
                    seen.add((start, end))
                    value = text[start:end]
                    after = text[end : end + _CONTEXT_CHARS]
                    before = text[max(start - _CONTEXT_CHARS, 0) : start]
                    is_valid = pii_type.is_valid(value)
                    is_base = is_valid and pattern == pii_type.base
                    yield Candidate(
                        name, start, end, is_valid, is_base, value, before, after
                    )


def _is_valid_match(pattern: str | None, span: Candidate) -> bool:
    return bool(pattern and span.is_valid and regex.fullmatch(pattern, span.value))


def _vote_standard_format(span: Candidate) -> int:
    return FOR if _is_valid_match(PII_TYPES[span.kind].layout, span) else ABSTAIN


def _vote_national_format(span: Candidate) -> int:
    if span.kind != "phone" or _vote_negative_cue(span):
        return ABSTAIN
    return FOR if _is_valid_match(_NATIONAL_PHONE, span) else ABSTAIN


def _vote_failed_validation(span: Candidate) -> int:
    return ABSTAIN if span.is_valid else AGAINST


def _vote_lookalike(span: Candidate) -> int:
    return AGAINST if _LOOKALIKE.fullmatch(span.value) else ABSTAIN


def _vote_known_value(span: Candidate) -> int:
    return FOR if _is_valid_match(PII_TYPES[span.kind].known, span) else ABSTAIN


def _vote_non_person_word(span: Candidate) -> int:
    words = _WORD.findall(span.value.lower())
    if span.kind == "name":
        if words[0] in _PLACE_PREFIXES or not _NAME_STOPWORDS.isdisjoint(words):
            return AGAINST
        if span.after[:2].istitle():
            words += span.words_after()[:1]
        # Ignore a company suffix on the next line, where it may start a job title in a signature.
        same_line_words = (
            words if span.after.startswith(" ") else _WORD.findall(span.value.lower())
        )
        if not _COMPANY_SUFFIXES.isdisjoint(same_line_words):
            return AGAINST
    return AGAINST if any(word in _NON_PERSON_WORDS for word in words) else ABSTAIN


def _vote_positive_cue(span: Candidate) -> int:
    if not span.is_valid or _vote_non_person_word(span):
        return ABSTAIN
    is_name = span.kind == "name"
    if is_name and (
        _NAME_LEFT_CONTEXT.match(span.before) or _NAME_RIGHT_CONTEXT.match(span.after)
    ):
        return FOR
    cues = PII_TYPES[span.kind].cues.split()
    return FOR if any(word in cues for word in span.words_before()) else ABSTAIN


def _vote_negative_cue(span: Candidate) -> int:
    return ABSTAIN if _NEGATIVE_CUES.isdisjoint(span.words_before()[-2:]) else AGAINST


def _vote_inside_token(span: Candidate) -> int:
    is_embedded = (
        regex.search(r"(\w|[=/]|\w[.-])\Z", span.before[-2:])
        or span.after[:1].isalnum()
    )
    return AGAINST if is_embedded else ABSTAIN


# Labelers abstain on known exceptions, as being outvoted would lower their global accuracy estimate.
LABELER_FAMILIES = {
    "regex": {
        "usual_layout": _vote_standard_format,
        "national_layout": _vote_national_format,
        "failed_check": _vote_failed_validation,
        "lookalike": _vote_lookalike,
    },
    "gazetteer": {
        "known_value": _vote_known_value,
        "impersonal_word": _vote_non_person_word,
    },
    "context": {
        "cue": _vote_positive_cue,
        "counter_cue": _vote_negative_cue,
        "inside_token": _vote_inside_token,
    },
}
LABELERS = {
    name: labeler
    for family in LABELER_FAMILIES.values()
    for name, labeler in family.items()
}


def votes(span: Candidate) -> list[int]:
    """Return each labeler's vote on the span, in ``LABELERS`` order."""
    return [labeler(span) for labeler in LABELERS.values()]


def traits(span: Candidate) -> list[str]:
    """Extract the classifier features used alongside the votes: span shape, words and context."""
    shape = (
        regex.sub(r"\p{L}+", "a", regex.sub(r"\d", "9", span.value))
        if span.is_valid
        else ""
    )
    features = [
        # All names share one shape, so its weight would only reflect which names received a vote.
        *([] if span.kind == "name" else [f"shape={shape}"]),
        *(f"word={word}" for word in _WORD.findall(span.value.lower())[-2:]),
        *(f"before={word}" for word in span.words_before()[-2:]),
        *(f"after={word}" for word in span.words_after()[:1]),
    ]
    return [f"{span.kind}:{span.is_valid:d}:{feature}" for feature in features]
