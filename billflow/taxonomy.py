"""The fixed set of category labels and the three rankings used to break ties between them."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

FALLBACK_LABEL = "其他"

# Keep the taxonomy small: it is configuration, embedded in prompts and compiled into expressions.
MAX_LABELS = 1000


class Category(NamedTuple):
    """A category label and its tie-breaking ranks. Lower ranks take precedence.

    `match_rank` is the position in the keyword dictionary and applies when a name matches several
    keywords. `conflict_rank` applies when several categories list the same keyword. `pattern_rank`
    applies when a keyword matches the `patterns` of several categories.
    """

    main_cat: str
    match_rank: int
    conflict_rank: int
    pattern_rank: int | None = None
    patterns: tuple[str, ...] = ()


class Taxonomy:
    """A collection of categories, sorted in keyword dictionary order (`match_rank`)."""

    def __init__(self, categories: Iterable[Category]) -> None:
        self.categories = sorted(
            categories, key=lambda c: (c.match_rank, c.conflict_rank, c.main_cat)
        )

    @classmethod
    def from_table(cls, table: DataFrame, max_labels: int = MAX_LABELS) -> Taxonomy:
        """Collect a taxonomy table to the driver, raising if it exceeds `max_labels` rows."""
        rows = table.take(max_labels + 1)
        if len(rows) > max_labels:
            raise ValueError(
                f"the taxonomy has more than max_labels = {max_labels} labels"
            )
        return cls(
            Category(
                row.main_cat,
                row.match_rank,
                row.conflict_rank,
                row.pattern_rank,
                tuple(pattern for pattern in row.patterns if pattern is not None),
            )
            for row in rows
        )

    @property
    def labels(self) -> list[str]:
        return [category.main_cat for category in self.categories]

    @property
    def dictionary_labels(self) -> list[str]:
        """The labels of a rebuilt dictionary, always including the fallback label."""
        return list(dict.fromkeys([*self.labels, FALLBACK_LABEL]))

    @property
    def labels_by_conflict_rank(self) -> list[str]:
        ranked = sorted(self.categories, key=lambda c: (c.conflict_rank, c.main_cat))
        return [category.main_cat for category in ranked]

    @property
    def overriding(self) -> list[Category]:
        """The categories that have override patterns, highest precedence first."""
        return sorted(
            (category for category in self.categories if category.patterns),
            key=lambda c: (
                c.pattern_rank is None,
                c.pattern_rank,
                c.conflict_rank,
                c.main_cat,
            ),
        )


# The standard labels (dining, transport, shopping, entertainment, education, transfer, lodging,
# investment, repayment, other) with their ranks and override patterns.
DEFAULT_TAXONOMY = Taxonomy(
    [
        Category("餐饮", 1, 7),
        Category("交通", 2, 6),
        Category("购物", 3, 5, 5, ("超市", "便利店", "生鲜")),
        Category("娱乐", 4, 8, 7, ("游戏", "软件", "订阅", "会员")),
        Category("教育", 5, 9),
        Category(
            "转账",
            6,
            1,
            2,
            ("发给", "红包", "转账", "妈妈", "爸爸", "家人", "朋友", "同学"),
        ),
        Category("住宿", 7, 4, 6, ("宾馆", "酒店", "民宿", "旅馆")),
        Category("理财", 8, 3, 4, ("理财", "基金", "零钱通", "理财通")),
        Category("还款", 9, 2, 3, ("银行", "信用卡", "还款")),
        Category("其他", 10, 10, 1, ("造型", "发艺", "理发", "美发", "美发店")),
    ]
)
