"""Small synthetic test tables with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates and cross-table collisions are common. The
data is skewed: one merchant, one transaction number and one statement each account for about a
third of their table.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from billflow import schemas
from billflow.taxonomy import DEFAULT_TAXONOMY
from tests.helpers import make_csv_statement, record, write_table, make_xlsx_statement

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

NAMES = [
    *("北门面馆", "北门面馆二店", "北门面馆&晨光超市"),
    *("晨光超市", " 晨光超市", f"晨光超市{IDEOGRAPHIC_SPACE}"),
    *("Café Été", "cafe ete", "CAFÉ ÉTÉ", "Cafe\N{COMBINING ACUTE ACCENT} Ete"),
    *("Café  Été", "Café\xa0Été", "青丝造型会员店", "同学银行"),
    *("云海酒店", "云海酒店(南)", "云海酒店（南）", "无名小铺", "飞驰单车"),
    *(
        "100%_[a-z]*\\",
        '老"铺",总店',
        "🌙夜市🏮",
        "🌙夜市🏮分店",
        "two\nlines",
        "aaaa",
        "aaaaaaa",
    ),
    *(
        "",
        " ",
        "/",
        "ab",
        "a*",
        "a.",
        "面",
        "...",
        "abc",
        "none",
        "长" * 128,
        "🌙" * 128,
    ),
    *(
        stem + suffix
        for stem in ("青禾", "Ôrvel", "ORVEL")
        for suffix in ("", " Inn", "书屋", "车行")
    ),
]
LABELS = [*DEFAULT_TAXONOMY.labels, "医疗"]
TRANSACTION_NUMBERS = [f"{n:028d}" for n in range(150)]

INVALID_TIMES = [None, "", " ", "2025", "2025-02-29 10:00:00", "2025-01-01 24:00:00"]
INVALID_TIMES += ["2025-01-01T10:00:00", "2025-01-01 10:00:00\n", "0000-01-01 00:00:00"]
INVALID_TIMES += [
    "2024-02-29 23:59:59",
    "2025-09-07 00:30:00",
    "２０２５-01-01 10:00:00",
]
VALID_AMOUNTS = ["5", "5.00", "9.5", "1,234.50", "+.005", "-2.675", "7."]
VALID_AMOUNTS += [f"{IDEOGRAPHIC_SPACE} 0\t", "99999999.99"]
INVALID_AMOUNTS = [
    None,
    "",
    "¥10",
    "1e3",
    "NaN",
    ".",
    "1.2.3",
    "- 1",
    "99999999.995",
    "１２",
    "1 0",
]

REPLIES = [
    None,
    "",
    " 餐饮\n",
    '"交通"',
    '" 餐饮 "',
    '" 购物 "，因为',
    "分类：餐饮",
    "餐饮.",
]
REPLIES += ["医疗", "住宿：宾馆。", f"理财{IDEOGRAPHIC_SPACE},x\ny", "其他"]

MALFORMED_PROPOSALS = [
    None,
    "",
    "```",
    "```json {} ```",
    "[]",
    "null",
    "{'餐饮': {}}",
    '{"a": 1,}',
]
MALFORMED_PROPOSALS += [
    '{"a": NaN}',
    "{} and more",
    '{"餐饮": {"keywords": null}}',
    '{"餐饮": {"keyw',
]


def write_edge_case_tables(folder, seed=1):
    generator = _RandomDataGenerator(seed)
    tables = [
        (schemas.BILL_ROWS, generator.bill_rows()),
        (schemas.EXPORT_FILES, generator.export_files()),
        (schemas.FACTS, generator.facts()),
        (schemas.MERCHANTS, generator.merchants()),
        (schemas.CATEGORIES, generator.categories()),
        (schemas.CURATED, generator.curated()),
        (schemas.FIXES, generator.fixes()),
        (schemas.RULES, generator.rules()),
        (schemas.MODEL_REPLIES, generator.replies()),
        (schemas.PROPOSALS, generator.proposals()),
        (schemas.TAXONOMY, generator.taxonomy()),
        (schemas.PINS, generator.pins()),
    ]
    for table, rows in tables:
        write_table(folder, table, generator.sample(rows, len(rows)))
    return str(folder)


def masked(number):
    return hashlib.sha256(number.encode()).hexdigest()[:32]


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_cases, edge_case_rate=0.1):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def time(self):
        day = datetime(2025, self.choice([1, 2, 3, 4, 6, 12]), self.choice([1, 2, 28]))
        return day + timedelta(
            hours=self.choice([0, 4, 12, 22]), seconds=self.choice([-1, 0, 60])
        )

    def arrival(self):
        return datetime(2026, 1, self.randint(1, 6))

    def record(self, bad_amounts=0.1):
        number = self.mostly(TRANSACTION_NUMBERS, TRANSACTION_NUMBERS[:1], 0.3)
        texts_with_numbers = [
            None,
            number,
            f"原单{TRANSACTION_NUMBERS[1]},{TRANSACTION_NUMBERS[1]}和{TRANSACTION_NUMBERS[2]}",
            f"9{number}",
        ]
        return [
            self.mostly([str(self.time())], INVALID_TIMES),
            self.mostly(["商户消费", "转账"], [None, "", "🌙" * 32, "x" * 33]),
            self.mostly(
                NAMES,
                [None, "长" * 129, "x" * 6000 + "晨光超市", *NAMES[:1] * 20],
                0.35,
            ),
            self.mostly(["/"], texts_with_numbers),
            self.mostly(["支出", "支出", "收入"], [None, "/", " 支出", ""], 0.2),
            self.mostly(VALID_AMOUNTS + ["5"] * 9, INVALID_AMOUNTS, bad_amounts),
            self.mostly(["零钱"], [None, "", "x" * 32, "x" * 33]),
            self.mostly(["支付成功", "已退款"], [None, "", "x" * 16, "x" * 17]),
            self.mostly([number], [None, "", "/", number + "\t"]),
            self.mostly(["/", ""], texts_with_numbers),
            self.mostly(["/", 'a "b",\nc'], texts_with_numbers),
        ]

    def bill_rows(self):
        rows = []
        for file_id, row_count in enumerate([200, 1, 1, 2, *[16] * 24], start=-3):
            file_metadata = (f"inbox/{file_id % 3}", self.arrival())
            rows += [
                (file_id, 19 + n, *file_metadata, *self.record())
                for n in range(row_count)
            ]
        for file_id in range(30, 42):
            fields = self.record(bad_amounts=0)
            fields[8] = f"7{file_id // 2}" if file_id < 40 else None
            rows.append((file_id, 19, "inbox/sparse", self.arrival(), *fields))
        for n, offset_seconds in enumerate([0, 0, 0, 60, 121, 180]):
            trade_time = datetime(2025, 9, 6, 23, 59, 30) + timedelta(
                seconds=offset_seconds
            )
            fields = record(f"8{n}", time=str(trade_time))
            rows.append((50, 19 + n, "inbox/burst", datetime(2026, 1, 1), *fields))
        return rows + self.choices(rows, k=60)

    def export_files(self):
        files = []
        for file_id in range(40):
            records = [
                self.record(bad_amounts=0.02) for _ in range(self.choice([0, 5, 12]))
            ]
            records = [
                self.mostly([r], [[], r[:8], r[:9], [*r, "more"]], 0.08)
                for r in records
            ]
            if file_id % 2:
                extension = self.mostly([".xlsx"], [".XLSX"])
                content = make_xlsx_statement(records)
            else:
                extension = self.mostly([".csv"], [".CSV", ".csv.tmp"])
                content = make_csv_statement(records, self.choice(["\n", "\r\n"]))
                content = self.choice(
                    [content, content.rstrip(), b"\xef\xbb\xbf" + content]
                )
            # Inject corrupt content: null, empty, invalid UTF-8, or truncated in a quoted field.
            content = self.mostly(
                [content], [None, b"", b"\xff\xfe", content[:16]], 0.2
            )
            name = self.mostly(
                [f"微信支付账单{n}" for n in "1２🌙"], ["~$微信支付账单"]
            )
            folder = f"inbox/{self.randrange(14)}"
            files.append((file_id, folder, name + extension, self.arrival(), content))
        return files

    def categories(self):
        labels = ["餐饮", "交通", "购物", "餐饮", "其他", "医疗", "购物"]
        return [(2 * n + 1, label, "综合", n % 3) for n, label in enumerate(labels)]

    def category_id(self):
        """Return a category ID. Orphan IDs include the next free ones, which loads must skip."""
        return self.mostly(range(1, 14, 2), [None, None, 2, 14, 15], 0.3)

    def peer_id(self):
        return self.mostly(range(45), [None, 45, 46, *[0] * 9], 0.4)

    def merchants(self):
        names = NAMES[:1] * 4 + self.sample(NAMES, 33) + self.choices(NAMES, k=8)
        refined_names = [None, None, None, "", "北门"]
        rows = [
            (n, name, self.choice(refined_names), self.category_id())
            for n, name in enumerate(names)
        ]
        return rows + [
            (-n, f"{n}号🌙茶铺🌙茶", None, 1 if n > 1 else 3) for n in range(1, 6)
        ]

    def fact_values(self, trans_hash):
        return [
            self.time(),
            self.choice([None, "商户消费"]),
            Decimal(
                self.choice(["5.00", "5.00", "0.00", "-5.00", "0.45", "99999999.99"])
            ),
            self.mostly([0, 1, 1], [None, 2]),
            self.choice([None, "零钱"]),
            self.choice([None, "", "支付成功"]),
            trans_hash,
            self.peer_id(),
            self.category_id(),
            None,
            self.choice([None, " note "]),
        ]

    def facts(self):
        numbers = self.sample(TRANSACTION_NUMBERS, 50) + [
            f"stored {n}" for n in range(70)
        ]
        return [
            (3 * n, *self.fact_values(masked(number)))
            for n, number in enumerate(numbers)
        ]

    def curated(self):
        invalid_fields = [
            (0, None),
            (2, None),
            (6, None),
            (6, "x" * 33),
            (9, "x" * 257),
        ]
        entries = []
        for entry_id in range(80):
            hashes = [masked(self.choice(TRANSACTION_NUMBERS)), "a", "A", "a ", ""]
            values = self.fact_values(self.choice(hashes))
            index, invalid_value = self.choice(invalid_fields)
            values[index] = self.mostly([values[index]], [invalid_value], 0.2)
            entries.append((entry_id, *values))
        return entries

    def fixes(self):
        return [
            (
                fix_id,
                self.mostly(
                    ["merchant", "merchant_facts", "transaction"], ["Merchant"]
                ),
                self.mostly(NAMES, [None]),
                self.peer_id(),
                self.mostly(range(0, 120, 3), [None, 1]),
                self.category_id(),
                self.mostly(LABELS, [None, "餐饮 "]),
            )
            for fix_id in range(120)
        ]

    def rules(self):
        keywords = [
            "北门面馆",
            "面馆",
            "超市",
            "Café",
            "cafe ete",
            "%_[",
            ".*",
            "🌙夜",
            "aaaaa",
        ]
        keywords += [
            "酒",
            "云海酒店(南)",
            "同学银行",
            "造型会员",
            '"铺",',
            "\\",
            "o\nl",
        ]
        keywords += ["Ôrvel Inn", "a\N{LINE SEPARATOR}]"]
        rule_keywords = keywords + self.choices(keywords, k=8)
        return [
            (rank, keyword, *map(self.choice, [LABELS, [None, "综合"], [None, 1]]))
            for rank, keyword in zip(
                self.sample(range(-20, 99), len(rule_keywords)), rule_keywords
            )
        ]

    def replies(self):
        return [
            (call_id, self.choice(NAMES), self.choice(REPLIES))
            for call_id in range(110)
        ]

    def proposal(self):
        keywords = [*NAMES, " 北门面馆\n", "面馆", "invented", 7, None, ["晨光超市"]]
        json_members = []
        for label in self.choices(LABELS, k=5):
            entry = self.mostly(
                [{"keywords": self.choices(keywords, k=4) * 2}], [{}, [], "x"]
            )
            json_members.append(
                json.dumps({label: entry}, ensure_ascii=self.random() < 0.5)[1:-1]
            )
        template = self.choice(
            ["{}", IDEOGRAPHIC_SPACE + "{}\n", "```json\n{}\n``` thanks", " ```\n{}"]
        )
        return template.format("{" + ", ".join(json_members) + "}")

    def proposals(self):
        replies = [(batch_id, "review", self.proposal()) for batch_id in range(4)]
        stages = ["draft", "draft", "review", "other"]
        for reply in MALFORMED_PROPOSALS + [self.proposal() for _ in range(8)]:
            replies.append((self.randrange(4), self.choice(stages), reply))
        return [
            (n, *reply) for n, reply in enumerate(self.sample(replies, len(replies)))
        ]

    def taxonomy(self):
        overrides = {
            "餐饮": {"patterns": (None, "面", "%_")},
            "教育": {"match_rank": 20},
        }
        return [
            c._replace(**overrides.get(c.main_cat, {}))
            for c in DEFAULT_TAXONOMY.categories
        ]

    def pins(self):
        keywords = ["示例大学", "晨光超市", "飞驰单车", "Café"]
        return [
            (pin_id, self.choice(keywords), self.choice(LABELS)) for pin_id in range(8)
        ]
