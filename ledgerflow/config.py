"""Business settings of the close: labels, excluded classes and fixed accounts.

Everything the classification needs beyond the rule tables lives in one frozen
object so that a caller can run the same operators for another ledger by
changing values, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Route:
    """One output route of the cascade: its label and its rank in the final union."""

    label: str
    rank: int


@dataclass(frozen=True)
class CloseConfig:
    """Settings of one monthly close.

    The default values are those of the original workflow: the two value classes
    that never take part, the marker of collection lines, the two special policy
    treatments, the fixed consulting account and the route labels with their ranks.
    """

    # Value classes whose lines are dropped before any matching.
    excluded_classes: tuple[str, ...] = ("Cost Sharing", "Outros Custos não Operacionais")
    # Substring of shareholder_group that marks a collection line (case and accents matter).
    collection_marker: str = "Cobrança"
    # Policy treatments that route a class away from its default account.
    consulting_treatment: str = "Consultoria"
    review_treatment: str = "Utilizar Reclassificador"
    # Destination account of every consulting line.
    consulting_account: str = "8176300000000000031000000"
    # Memo prefix delimiter and the supplier value meaning "no supplier".
    memo_delimiter: str = "-"
    blank_supplier: str = "0"
    # Constants of the upload table.
    currency: str = "BRL"
    invoice_number: str = ""
    null_text: str = "nan"
    # Package label for a destination with no package.
    no_package: str = "(sem pacote)"
    # Route labels and ranks; the rank orders the final union and the ERP index.
    collection: Route = Route("Cobrança", 1)
    account_match: Route = Route("Match conta x classe", 2)
    management_match: Route = Route("Match classe conta OM", 3)
    class_default: Route = Route("Arbitrado classe", 4)
    consulting: Route = Route("Consultorias", 5)
    review: Route = Route("Reclassificador", 6)
    # Null join keys never match unless this is set.
    nulls_match: bool = False
    # Extra scope columns that separate independent closes (besides period).
    scope_columns: tuple[str, ...] = field(default_factory=tuple)

    @property
    def special_treatments(self) -> tuple[str, str]:
        return (self.review_treatment, self.consulting_treatment)

    @property
    def routes(self) -> tuple[Route, ...]:
        return (
            self.collection,
            self.account_match,
            self.management_match,
            self.class_default,
            self.consulting,
            self.review,
        )


DEFAULT_CONFIG = CloseConfig()
