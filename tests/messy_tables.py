"""Random low-cardinality tables that combine nulls, ties, duplicates and boundary values.

All names, addresses, password hashes and corrupted lines are synthetic test data.
"""

import hashlib
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from stackwarden.catalog.model import LINKS
from tests.support import FIELD_IDS, make_registry_rows, write_tables

IDS = range(1, 21)
USERS = [
    "ann@x.example",
    " ANN@x.example ",
    "bo@x.example",
    "Éva@x.example",
    "n1",
    "N2 ",
    "",
    " ",
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r",
    " padded ",
    "a||b",
    "｢x｣",
    "𝛼",
    "\\.",
]
TEXT_VALUES_BY_FIELD = {
    "dc.title": ["ORIGINAL"] * 4
    + ["original", "Administrator", "Funded Research", "A", "A} x"],
    "dc.date.accessioned": [
        "2023-05-01",
        "2024-01-01",
        "2024",
        "1999-12",
        "n.d.",
        "20",
        "२०२४",
    ],
    "dc.relation": ["Grant 1", " grant 1", "GRANT 2", "Grant 3"],
    "dc.identifier": ["r1", "r1 ", "r2", "r3", "r4", "r5", "r6", "r7"],
    "dc.contributor.author": [
        "Ann",
        "ann ",
        "Anne",
        "An",
        "A  nn",
        "Nan",
        "A𝛼n",
        "Aén",
        "x",
        "y",
    ],
    "dc.type": ["Article", "Thesis"],
}

# DST starts on this date in the test time zone, so clocks skip from 02:00 to 03:00.
NEAR_DST_TRANSITION = datetime(2025, 3, 9, 1, 30)


def write_messy_tables(output_dir: Path, seed: int) -> str:
    """Write random tables to a data directory, deterministically for a given seed."""
    return write_tables(output_dir, **MessyDataGenerator(seed).tables())


class MessyDataGenerator(random.Random):
    """Seeded random row generator for the test tables."""

    def tables(self) -> dict[str, list]:
        """Generate rows for every table, keyed by table name."""
        return {
            **self.catalog(),
            **self.files(),
            "log_line": self.log_lines(),
            "host_check": self.host_checks(),
        }

    def maybe(self, values: Sequence) -> object:
        """Return a random element of `values`, or occasionally None."""
        return None if self.random() < 0.08 else self.choice(values)

    def catalog(self) -> dict[str, list]:
        """Generate rows for all catalog tables except `bitstream`."""
        flags = [True, True, True, False]
        resource_types = [0, 0, 1, 2, 2, 2, 3, 4, 5, 6, 7, 9]
        dates = [
            None,
            date(2025, 1, 20),
            date(2025, 1, 21),
            date(2026, 7, 9),
            date(9999, 1, 1),
        ]
        hashes = ["", "h" * 31, "h" * 32, "𝛼" * 127, "h" * 128]
        handles = [
            (f"990001/{n}", self.maybe([2] * 6 + [3]), self.maybe(IDS))
            for n in range(3, 45)
        ]
        formats = [
            (
                n,
                "format",
                None,
                None,
                None,
                self.maybe(EDGE_CASE_STRINGS),
                self.maybe(EDGE_CASE_STRINGS),
            )
            + (self.maybe(range(4)), self.maybe([False, False, True]))
            + (self.maybe([[], ["b", None, "B", "b"], [None], [""], ["z"]]),)
            for n in range(1, 9)
        ]
        return {
            "item": [
                (
                    n,
                    self.maybe(IDS),
                    self.maybe(flags),
                    self.maybe([False] * 5 + [True]),
                )
                + (self.maybe([1, 2, 2, 3, 99]),)
                for n in IDS[:-2]
            ],
            "eperson": [
                (n, self.maybe(USERS + [f"u{n}@x.example"] * 8), self.maybe(flags))
                + (self.maybe(USERS + [f"u{n}"] * 8), self.maybe(hashes))
                + (self.maybe(EDGE_CASE_STRINGS), self.maybe(EDGE_CASE_STRINGS))
                for n in IDS[:-2]
            ],
            "named_resource": [
                (n, resource_type, self.maybe(TEXT_VALUES_BY_FIELD["dc.title"] + [""]))
                for resource_type in (1, 3, 4, 6, 9)
                for n in IDS[:-3]
            ],
            "catalog_link": [
                (n, table, self.maybe([2] * 3 + list(IDS)), self.maybe(IDS))
                for table in (*LINKS, "unheard_of")
                for n in range(50)
            ],
            "handle": [("990001/2", 3, 2), *handles],
            "metadatavalue": [
                (n, *row) for n, row in enumerate(self.metadata(resource_types))
            ],
            "resourcepolicy": [
                (
                    n,
                    self.maybe(resource_types),
                    self.maybe(IDS),
                    self.maybe([0] * 9 + list(range(-1, 13))),
                )
                + (self.maybe(IDS), self.choice(dates) if n % 2 else None)
                for n in range(200)
            ],
            "registry_entry": [
                *make_registry_rows(),
                (90, "field", "dc", "title"),
                (1, "other"),
                *formats,
            ],
        }

    def metadata(self, resource_types: Sequence[int]) -> list[tuple]:
        """Generate `metadatavalue` rows without the ID column."""
        title_field_id = FIELD_IDS["dc.title"]
        rows = [
            (3, 2, title_field_id, "Funded Research"),
            (6, 2, title_field_id, "Administrator"),
        ]
        for field in self.choices([*FIELD_IDS, *["dc.title"] * 8], k=1000):
            texts = TEXT_VALUES_BY_FIELD.get(field, []) * 4 + EDGE_CASE_STRINGS
            if field.startswith("dc.relation."):
                texts = EDGE_CASE_STRINGS[:3] + [f"hdl:990001/{n}" for n in range(47)]
            default_type = 7 if field.startswith("eperson.") else 2
            resource_type = self.maybe(
                resource_types
                if field == "dc.title"
                else [default_type, default_type, 3]
            )
            field_id = self.maybe([FIELD_IDS[field]] * 20 + [90, 99])
            rows.append((resource_type, self.maybe(IDS), field_id, self.maybe(texts)))
        return rows

    def files(self) -> dict[str, list]:
        """Generate rows for the `bitstream` and `asset_file` tables."""
        contents = [b"", b"terms", b"terms", b"\xff\x00"]
        digests = [hashlib.md5(content).hexdigest() for content in contents]
        checksums = digests + [digests[1].upper(), f" {digests[1]}"]
        paths = [f"store/{n}" for n in IDS]
        return {
            "bitstream": [
                (
                    n,
                    self.maybe([False, True]),
                    self.maybe(range(10)),
                    self.maybe(range(500)),
                )
                + (self.maybe(checksums), self.maybe(paths))
                for n in IDS[:-1]
            ],
            "asset_file": [(path, self.choice(contents)) for path in paths[3:]],
        }

    def log_lines(self) -> list[tuple]:
        """Generate `log_line` rows in random order, including duplicates."""
        files = {
            "app.log.2024-12-31": (self.application_line, 150),
            "app.log.2025-01-02": (self.application_line, 150),
            "app.log.2025-01-03": (self.request_line, 40),
            "old-app.log": (self.application_line, 5),
            "handle-plugin.log.2025-01-02": (self.handle_line, 20),
            "catalina.out": (self.container_line, 25),
            "catalina.out-20250105.gz": (self.container_line, 15),
            "cocoon.log.2025-01-02": (self.container_line, 5),
        }
        rows = [
            (host, file_name, 3 * line_index, self.damaged(generate_line()))
            for file_name, (generate_line, num_lines) in files.items()
            for host in ("web-1", "Web 2/é", "_web%3")
            for line_index in range(num_lines)
        ]
        return self.delivered(rows)

    def moment(self) -> datetime:
        """Generate a timestamp within one second of a five-minute boundary."""
        seconds = 300 * self.randrange(60) + self.choice([0, 0, 0, 1, -1])
        return NEAR_DST_TRANSITION + timedelta(seconds=seconds)

    def stamp(self) -> str:
        """Generate a log line's timestamp prefix, which is occasionally invalid."""
        invalid = ["2025-02-30 10:00:00", "2025-03-09 24:00:00", "2025-03-09T02:00:00"]
        return (
            self.choice([f"{self.moment()}"] * 30 + ["2024-12-20 23:59:59", *invalid])
            + ",123"
        )

    def application_line(self) -> str:
        """Generate a log line for user activity or a file change, including near misses."""
        user = self.choice(USERS)
        ids = [*map(str, IDS), *map(str, range(1, 40)), "007", "", "1x", "9" * 20]
        bitstream_id, bundle_id, item_id = self.choices(ids, k=3)
        suffix = self.choice([";", ";  ", "; a;", ""])
        separator = self.choice(",,:")
        action = self.choice(["add", "remove"])
        source, message = self.choice(
            [
                *[("PasswordServlet", f"failed_login:email={user}, result=2")] * 6,
                *[("AuthenticationUtil", "login:type=explicit")] * 2,
                ("PasswordServlet", f"login:failed_login:email=x,:email={user}"),
                ("Relay", "login:type=explicit"),
                ("PasswordServlet", "failed_login:no_account"),
                ("Directory", f"autoregister:netid={user}"),
                ("SWORDService", f"Authenticated user: {user}{suffix}"),
                (
                    "Bundle",
                    f"remove_bitstream:bundle_id={bundle_id},bitstream_id={bitstream_id}",
                ),
                (
                    "Bundle",
                    f"remove_bitstream:bundle_id=1,old_bundle_id={bundle_id},bitstream_id=2",
                ),
                (
                    "Bundle",
                    f"add_bitstream:bundle_id={bundle_id}{separator}bitstream_id={bitstream_id}",
                ),
                ("Bitstream", f"update_bitstream:bitstream_id={bitstream_id}"),
                (
                    "Bitstream",
                    f"delete_bitstream:bitstream_id={self.choice([bitstream_id, 2])}",
                ),
                (
                    "Collection",
                    f"set_logo:collection_id=1,logo_bitstream_id={bitstream_id}",
                ),
                ("Item", f"{action}_bundle:item_id={item_id},bundle_id={bundle_id}"),
            ]
        )
        session = f"session_id={self.choice(['', *map(str, range(40))])}"
        address = f"ip_addr={self.choice(['192.0.2.1', '192.0.2.2', '::1'])}"
        return f"{self.stamp()} INFO  a.{source} @ {user}:{session}:{address}:{message}"

    def request_line(self) -> str:
        """Generate a file request log line, sometimes dated on the day an embargo ends."""
        timestamp = self.choice(
            [self.stamp(), "2025-01-20 23:59:59,999", "2025-01-21 00:00:00,000"]
        )
        user = self.choice(["anonymous", USERS[0]])
        bitstream_id = self.choice([*IDS, "9" * 20])
        return f"{timestamp} INFO  a.FileView @ {user}:session_id=1:view_bitstream:bitstream_id={bitstream_id}"

    def handle_line(self) -> str:
        """Generate a handle server log line."""
        messages = ["Loading a"] * 3 + [
            "Loading  ",
            "loading a",
            "Loading b @ Loading a",
        ]
        return f"{self.stamp()} INFO  Plugin @ {self.choice(messages)}"

    def container_line(self) -> str:
        """Generate a servlet container log line."""
        invalid = [
            "Feb 30, 2025 1:00:00 AM",
            "Mar 09, 2025 13:00:00 PM",
            "MAR 09, 2025 1:00:00 AM",
        ]
        valid = [f"{self.moment():%b %d, %Y %I:%M:%S %p}"] * 6 + [
            "Mar 09, 2025 12:00:00 PM"
        ]
        timestamp = self.choice([*valid, "Jan 05, 2025 12:00:00 AM", *invalid])
        suffixes = [
            "startup.Catalina load",
            "STARTUP.Permission LOAD",
            "startup.Apps loaded",
        ]
        errors = [
            f"SEVERE: {self.randrange(9)} Permission denied",
            "no PERMISSIONS",
            "permiſſion",
        ]
        return self.choice(
            [f"{timestamp} {self.choice(suffixes)}", self.choice(errors)]
        )

    def damaged(self, text: str) -> str:
        """Return `text`, occasionally corrupted by truncation, padding or a line break."""
        split_index = self.randrange(len(text) + 1)
        corrupted = [
            text[:split_index],
            text[split_index:],
            f"{text} ",
            f"{text}\n",
            f"{text[:split_index]}\u2028{text[split_index:]}",
        ]
        return self.choice([text] * 30 + corrupted)

    def host_checks(self) -> list[tuple]:
        """Generate `host_check` rows in random order, including duplicates."""
        output_generators = {
            "df": self.disks,
            "netstat": self.sockets,
            "page": self.page,
            "probe": str,
        }
        rows = []
        for check_id in self.sample(range(1000), 400):
            tool = self.choice(list(output_generators))
            early_timestamp = datetime(2025, 1, 1) + timedelta(
                self.randrange(7), 0, self.choice([0, 0, 1])
            )
            rows.append(
                (check_id, self.randrange(6), self.choice(["web-1", "Web 2/é"]))
                + (
                    self.choice([self.moment(), early_timestamp]),
                    tool,
                    self.maybe(range(4)),
                )
                + (
                    self.maybe(["http://a.example/", "http://A.example/"]),
                    self.maybe(EDGE_CASE_STRINGS),
                )
                + (self.maybe([20]), self.maybe([0, 0, 0, 4, -1]))
                + (self.maybe([self.damaged(output_generators[tool]())]),)
            )
        return self.delivered(rows)

    def disks(self) -> str:
        """Generate sample output of the `df` command."""
        headers = [
            "Filesystem Size Used Avail Use% Mounted on",
            "a b c d 99% /",
            "/dev/first",
        ]
        lines = [self.choice(headers)]
        for _ in range(4):
            percent = self.choice([70, 71, 80, 81, 90, 91, "-", "091", "+95", "9" * 10])
            device = self.choice(
                ["/dev/a ", "/dev/a\t", "/dev/long\n  ", "two words\n ", "% "]
            )
            mount = self.choice(["/", "/var", "/opt", "/var/", "/old disk", "/m%"])
            lines.append(f"{device}9G 8G 1G {percent}% {mount}")
        return "\n".join(lines) + "\n"

    def sockets(self) -> str:
        """Generate sample output of the `netstat` command."""
        lines = ["tcp 0 0 a 10.2.3.4:1 OPEN 1 2 7/java"] * self.choice(
            [0, 0, 1, 1, 2, 2, 64, 65]
        )
        for _ in range(4):
            address = self.choice(
                ["::ffff:10.2.3.4:5", "10.2.3.45", "110.2.3.4", "10x2.3.4"]
            )
            state = self.choice(["OPEN", "WAIT"])
            process = self.choice(["8/java", "9/Java"])
            line = f" tcp\t0 0 a {address} {state} 1 2 {process} off"
            lines.append(
                self.choice([line] * 5 + ["java 10.2.3.4", "java 10.2.3.4. 10.2.3.4"])
            )
        return "\n".join(lines) + "\n"

    def page(self) -> str:
        """Generate the HTML of a fetched page."""
        tags = [
            *[f'<meta name="Generator" content="v{self.choice([1, 1, 2])}">'] * 6,
            '<metaname="Generator"\ncontent="" x="y">',
            '<meta name="Generator" content="open>',
            '<meta name="generator" content="lower">',
            '<meta id="a" name="Generator" content="late">',
        ]
        return (
            f'<html lang="en">{"".join(self.choices(tags, k=self.randrange(3)))}</html>'
        )

    def delivered(self, rows: list[tuple]) -> list[tuple]:
        """Return the rows in random order, with 10% of them duplicated."""
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))
