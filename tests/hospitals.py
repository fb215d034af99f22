"""Two small hospital test datasets. All people, record numbers and claims are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

at = datetime.fromisoformat
day = date.fromisoformat


def sample_hospital() -> dict[str, list[tuple]]:
    """Return a clean dataset of five encounters, small enough to verify results by hand.

    Encounter 2 is followed by a return visit.
    """
    return {
        "specialties": [
            (1, "Heart", "HRT"),
            (2, "General", "GEN"),
            (3, "Emergency", "EM"),
        ],
        "departments": [
            (1, "North Ward", 3, 20),
            (2, "Clinic", 2, 30),
            (3, "Casualty", 1, 45),
        ],
        "providers": [
            (11, "Ada", "Quill", "MD", 1, 1),
            (12, "Ben", "Reed", "MD", 2, 2),
            (13, "Cy", "Stone", "DO", 3, 3),
        ],
        "diagnosis_codes": [
            (31, "A10", "Ailment"),
            (32, "B20", "Bother"),
            (33, "C30", "Complaint"),
        ],
        "procedure_codes": [
            (41, "P1", "Probe"),
            (42, "P2", "Scan"),
            (43, "P3", "Splint"),
        ],
        "patients": [
            (21, "Pat", "One", day("1955-03-15"), "M", "R1"),
            (22, "Sam", "Two", day("1962-07-22"), "F", "R2"),
            (23, "Lee", "Three", day("1948-11-08"), "X", "R3"),
        ],
        "encounters": [
            (
                1,
                21,
                11,
                "Outpatient",
                at("2024-05-10 10:00"),
                at("2024-05-10 11:30"),
                1,
            ),
            (2, 21, 11, "Inpatient", at("2024-06-02 14:00"), at("2024-06-06 09:00"), 1),
            (
                3,
                22,
                12,
                "Outpatient",
                at("2024-05-15 09:00"),
                at("2024-05-15 10:15"),
                2,
            ),
            (4, 23, 13, "ER", at("2024-06-12 23:45"), at("2024-06-13 06:30"), 3),
            (5, 21, 13, "ER", at("2024-06-20 08:00"), at("2024-06-20 10:00"), 3),
        ],
        "encounter_diagnoses": [
            (51, 1, 31, 1),
            (52, 1, 32, 2),
            (53, 2, 31, 1),
            (54, 2, 33, 2),
            (55, 3, 32, 1),
            (56, 4, 31, 1),
        ],
        "encounter_procedures": [
            (61, 1, 41, day("2024-05-10")),
            (62, 1, 42, day("2024-05-10")),
            (63, 2, 41, day("2024-06-02")),
            (64, 3, 41, day("2024-05-15")),
        ],
        "billing": [
            (71, 1, Decimal(350), Decimal(280), day("2024-05-11"), "Paid"),
            (72, 2, Decimal(12500), Decimal(10000), day("2024-06-08"), "Pending"),
            (73, 3, Decimal(200), Decimal(150), day("2024-05-16"), "Denied"),
        ],
    }


def edge_case_hospital(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate low-cardinality data with frequent nulls, ties, duplicates and boundary values."""
    rng = random.Random(seed)
    microsecond = timedelta(microseconds=1)
    # Cover calendar boundaries, a leap day, an hour skipped by DST, and the refresh windows.
    base_timestamps = [
        at(text)
        for text in (
            "2023-01-01",
            "2024-02-29 12:00",
            "2024-03-10 02:30",
            "2025-02-28",
            "2025-11-17",
            "2025-12-25",
            "2027-12-02",
        )
    ]
    offsets = [timedelta(days=days) for days in (0, 0, 1, 30, 45)]
    durations = [
        *offsets,
        timedelta(seconds=18),
        timedelta(days=-1),
        timedelta(seconds=-18),
        microsecond,
    ]

    def pick(*values):
        return rng.choice(values)

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def random_timestamp():
        return (
            pick(*base_timestamps) + pick(*offsets) + pick(-1, 0, 0, 0, 1) * microsecond
        )

    def random_amount():
        return maybe_null(Decimal(pick(0, 1, -1, 100, -1001, 33333, 250075)) / 100)

    def random_patient():
        return (
            maybe_null(pick("Ann", "ann ", "", "Zoë", "𠮷" * 100)),
            maybe_null(pick("Fir", "Oak", "n" * 101)),
            maybe_null(
                pick(
                    day("2000-02-29"),
                    day("1950-03-10"),
                    day("2024-12-25"),
                    day("2030-02-28"),
                )
            ),
            maybe_null(pick("F", "f", "n/a")),
            maybe_null(pick("R1", "r1", "R1 ", "R" * 21, f"R{rng.randrange(2, 40)}")),
        )

    def random_encounter():
        start = random_timestamp()
        return (
            maybe_null(pick(-1, 0, 0, 0, 0, 0, 0, *range(1, 16))),
            maybe_null(pick(-1, 99, *range(1, 9))),
            maybe_null(
                pick(
                    "Inpatient",
                    "Inpatient",
                    "Outpatient",
                    "ER",
                    "inpatient",
                    "Unknown",
                    "",
                )
            ),
            maybe_null(start),
            maybe_null(start + pick(*durations)),
            maybe_null(pick(1, 2, 3, 99)),
        )

    def random_encounter_id():
        return maybe_null(rng.randrange(-5, 330))

    def build_change_feed(rows):
        changes = [
            (change_id, *row, random_timestamp()) for change_id, row in enumerate(rows)
        ]
        changes += rng.sample(changes, 10)
        return rng.sample(changes, len(changes))

    def build_code_table(code):
        entries = [(code, "a"), (code, "a"), (code, "b")]
        entries += [(code.lower(), None), (None, "c"), ("", "")]
        return [(code_id, *entry) for code_id, entry in enumerate(entries, start=8)]

    def random_code_id():
        return maybe_null(pick(-1, 99, *range(8, 14), *range(8, 14)))

    def random_claim():
        status = maybe_null(pick("Paid", "Pending", "Denied"))
        return (
            random_encounter_id(),
            random_amount(),
            random_amount(),
            maybe_null(random_timestamp().date()),
            status,
        )

    return {
        "specialties": [
            (1, "Eye", "E"),
            (2, "Eye", None),
            (3, None, "N"),
            (4, "Unknown", "U" * 11),
        ],
        "departments": [
            (1, "East", 1, 3),
            (2, None, None, 0),
            (3, "East", 2, None),
            (4, "", 0, 9),
        ],
        "providers": [
            (
                provider_id,
                maybe_null("Dee"),
                "Elm",
                maybe_null("MD"),
                specialty_id,
                pick(1, 2, 3, 99, None),
            )
            for provider_id, specialty_id in enumerate(
                (1, 1, 2, 2, 3, 4, 99, None, 1), start=1
            )
        ],
        "diagnosis_codes": build_code_table("VQ10.0"),
        "procedure_codes": build_code_table("PX1"),
        "patients": [
            (patient_id, *random_patient())
            for patient_id in (*range(10), *range(100, 130))
        ],
        "encounters": [
            (encounter_id, *random_encounter()) for encounter_id in range(-3, 300)
        ],
        "encounter_diagnoses": [
            (
                row_id,
                random_encounter_id(),
                random_code_id(),
                maybe_null(pick(0, 1, 1, 2, 99)),
            )
            for row_id in range(900)
        ],
        "encounter_procedures": [
            (
                row_id,
                random_encounter_id(),
                random_code_id(),
                maybe_null(random_timestamp().date()),
            )
            for row_id in range(600)
        ],
        "billing": [
            (
                row_id,
                random_encounter_id(),
                random_amount(),
                random_amount(),
                maybe_null(random_timestamp().date()),
                maybe_null(
                    pick(
                        "Paid",
                        "Paid",
                        "Pending",
                        "Denied",
                        "denied",
                        "Denied ",
                        "?" * 51,
                    )
                ),
            )
            for row_id in range(450)
        ],
        "patient_changes": build_change_feed(
            (pick(0, 0, 0, *range(13)), *random_patient()) for _ in range(80)
        ),
        "encounter_changes": build_change_feed(
            (rng.randrange(240, 320), *random_encounter()) for _ in range(160)
        ),
        "provider_changes": build_change_feed(
            (
                pick(1, 2, 7, 99),
                "Dee",
                "Ash",
                "DO",
                pick(1, 2, 3, 99, None),
                pick(1, 2, None),
            )
            for _ in range(12)
        ),
        "encounter_diagnosis_changes": build_change_feed(
            (
                rng.randrange(880, 940),
                random_encounter_id(),
                random_code_id(),
                maybe_null(pick(0, 1, 2)),
            )
            for _ in range(70)
        ),
        "encounter_procedure_changes": build_change_feed(
            (
                rng.randrange(570, 630),
                random_encounter_id(),
                random_code_id(),
                maybe_null(random_timestamp().date()),
            )
            for _ in range(70)
        ),
        "billing_changes": build_change_feed(
            (rng.randrange(420, 480), *random_claim()) for _ in range(90)
        ),
    }
