"""Business rules of the spare-parts mart."""

from __future__ import annotations

from dataclasses import dataclass

# ERP codes: the valid-to date of an open-ended record, the first equipment usage segment, the
# category of equipment BOMs and the item type of stock items.
OPEN_END_DATE = "99991231"
FIRST_SEGMENT = "001"
EQUIPMENT_BOM = "E"
STOCK_ITEM = "L"


@dataclass(frozen=True)
class MartRules:
    """Scope of the mart. Pass e.g. ``MartRules(plants=("1100",))`` to any job to override the defaults."""

    # Equipment: planning plants (also the valuation plants), language of all texts, allowed types.
    plants: tuple[str, ...] = ("1100", "2800")
    language: str = "E"
    equipment_types: tuple[str, ...] = (
        "M",
        "C",
        "S",
        "G",
        "K",
        "E",
        "I",
        "Q",
        "U",
        "D",
        "",
    )

    # Trees: minimum size, required and excluded keywords for root labels, number of level columns.
    least_tree_size: int = 3
    wanted_words: tuple[str, ...] = ("Spare Part Products",)
    barred_words: tuple[str, ...] = ("wrong", "error", "fel")
    level_count: int = 16

    # Models with this prefix are grouped by their leading characters; all others share one family.
    family_prefix: str = "SGT"
    family_length: int = 7
    other_family: str = "Other"

    # Maintenance BOM usage, sales organization and condition type for list prices, spare-part class type.
    bom_usage: int = 4
    sales_organization: str = "1100"
    price_type: str = "PR00"
    class_type: int = 23


DEFAULT_RULES = MartRules()
