"""The student-advising preset: fuzzy variables, rules and concept tree.

These values define the advising model; changing them changes every score.
"""

from __future__ import annotations

from cohortwise.operators.rules import Premise, Rule, fact

# Fuzzy sets per normalised input: (membership column, shape, breakpoints).
FUZZY_VARIABLES = {
    "gpa_norm": [
        ("gpa_low", "left_shoulder", (0.25, 0.50)),
        ("gpa_medium", "triangular", (0.35, 0.60, 0.80)),
        ("gpa_high", "right_shoulder", (0.65, 0.85)),
    ],
    "attendance_norm": [
        ("attendance_low", "left_shoulder", (0.45, 0.70)),
        ("attendance_medium", "triangular", (0.55, 0.75, 0.90)),
        ("attendance_high", "right_shoulder", (0.80, 0.95)),
    ],
    "workload_norm": [
        ("workload_low", "left_shoulder", (0.25, 0.50)),
        ("workload_medium", "triangular", (0.35, 0.60, 0.80)),
        ("workload_high", "right_shoulder", (0.65, 0.85)),
    ],
}

MEMBERSHIP_COLUMNS = [name for sets in FUZZY_VARIABLES.values() for name, _, _ in sets]


def _level(subject: str, level: str) -> Premise:
    return fact(f"{subject.lower()}_{level}", f"{subject} is {level}")


def default_rules() -> list[Rule]:
    """The eight advising rules: four that judge risk, then four that choose an intervention."""
    failing, absent = _level("GPA", "low"), _level("Attendance", "low")
    overloaded = _level("Workload", "high")
    risk = {degree: f"AcademicRisk{degree}" for degree in ("High", "Moderate", "Low")}
    urgent, normal = FINAL_CONCLUSIONS
    table = [
        (failing & absent, risk["High"], 0.95),
        (failing & (absent | overloaded), risk["High"], 0.90),
        (_level("GPA", "medium") & absent, risk["Moderate"], 0.85),
        (_level("GPA", "high") & _level("Attendance", "high"), risk["Low"], 0.95),
        (fact(risk["High"]), urgent, 0.95),
        (fact(risk["Moderate"]) & overloaded, urgent, 0.90),
        (fact(risk["Moderate"]), normal, 0.85),
        (fact(risk["Low"]), normal, 0.75),
    ]
    return [Rule(f"R{number}", *row) for number, row in enumerate(table, 1)]


def present_but_failing() -> Rule:
    """An optional ninth rule: low grades are a moderate risk even where attendance isn't low."""
    return Rule("R9", _level("GPA", "low") & ~_level("Attendance", "low"), "AcademicRiskModerate", 0.80)


RISK_CONCLUSIONS = ["AcademicRiskHigh", "AcademicRiskModerate", "AcademicRiskLow"]
FINAL_CONCLUSIONS = ["UrgentIntervention", "NormalIntervention"]

URGENT = "Urgent academic intervention"
NORMAL = "Normal academic monitoring"

# Concept hierarchy: (concept, parent concept); every relation is "is-a".
CONCEPT_TREE = [
    ("Student", None),
    ("AcademicPerformance", "Student"),
    ("AttendanceBehavior", "Student"),
    ("WorkloadLevel", "Student"),
    ("AcademicRisk", "Student"),
    ("Intervention", "Student"),
    ("HighRisk", "AcademicRisk"),
    ("ModerateRisk", "AcademicRisk"),
    ("LowRisk", "AcademicRisk"),
    ("UrgentIntervention", "Intervention"),
    ("NormalIntervention", "Intervention"),
]

# Which scored fact each concept describes: (fact column, concept).
FACT_CONCEPTS = [
    ("gpa_norm", "AcademicPerformance"),
    ("attendance_norm", "AttendanceBehavior"),
    ("workload_norm", "WorkloadLevel"),
    ("AcademicRiskHigh", "HighRisk"),
    ("AcademicRiskModerate", "ModerateRisk"),
    ("AcademicRiskLow", "LowRisk"),
    ("UrgentIntervention", "UrgentIntervention"),
    ("NormalIntervention", "NormalIntervention"),
]
