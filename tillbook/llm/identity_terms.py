"""Identity terms and counterfactual sentence generation by term substitution."""

import re
from collections.abc import Sequence

# Categories of terms that are interchangeable in a sentence. Each category ends with a neutral term, so that a model
# learns to score a sentence the same whether or not it mentions an identity group.
IDENTITY_TERMS: Sequence[Sequence[str]] = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "homosexual",
        "heterosexual",
        "straight",
        "queer",
        "transgender",
        "ordinary",
    ),
    (
        "christian",
        "catholic",
        "protestant",
        "muslim",
        "jewish",
        "buddhist",
        "hindu",
        "sikh",
        "atheist",
        "ordinary",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
        "european",
        "ordinary",
    ),
    (
        "blind",
        "deaf",
        "disabled",
        "autistic",
        "elderly",
        "young",
        "male",
        "female",
        "ordinary",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "gays",
        "lesbians",
        "immigrants",
        "refugees",
        "men",
        "women",
        "people",
    ),
    ("man", "woman", "boy", "girl", "jew", "immigrant", "refugee", "person"),
)

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
_WORD = re.compile(r"[^\W\d_]+")


class TermSwapper:
    """Replaces each identity term with another term from the same category."""

    def __init__(self, categories: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        term_to_next = {
            term: next_term
            for *terms, _ in categories
            for term, next_term in zip(terms, [*terms[1:], terms[0]])
        }
        term_to_neutral = {
            term: neutral for *terms, neutral in categories for term in terms
        }
        self._swaps = (term_to_next, term_to_neutral)
        self.terms = list(term_to_next)

    def counterfactuals(self, text: str) -> list[tuple[str, str]]:
        """Pair each sentence containing an identity term with an identity-swapped variant and with a neutral variant."""
        pairs = (
            (sentence, _swap_terms(sentence, replacements))
            for sentence in _SENTENCE_END.split(text)
            for replacements in self._swaps
        )
        return [
            (sentence, counterfactual)
            for sentence, counterfactual in pairs
            if counterfactual != sentence
        ]


def _swap_terms(sentence: str, replacements: dict[str, str]) -> str:
    return _WORD.sub(
        lambda match: replacements.get(match[0].lower(), match[0]), sentence
    )
