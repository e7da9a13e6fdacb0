"""Layouts of the results tables, stored table schemas and view columns.

Every cell is stored as nullable text. A stored table holds the union of the
layouts its event used over the years; a season whose layout lacks a column has
nulls there. ``year`` (bigint) and ``competition`` (string) come from the
storage path.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

PARTITION_COLUMNS = ["competition", "year"]

# Every season year the results cover.
SEASON_YEARS = list(range(2011, 2026))

# Column names of each known extracted layout, keyed by (event, width).
# These names are the stored column names and must stay exactly as written.
LAYOUTS: dict[tuple[str, int], list[str]] = {
    ("overall", 13): ["Place", "CarNum", "Team", "Penalty", "CostScore", "PresentationScore", "DesignScore",
                      "AccelerationScore", "SkidPadScore", "AutocrossScore", "EnduranceScore",
                      "EfficiencyScore", "TotalScore"],
    ("overall", 12): ["Place", "CarNum", "Team", "Penalty", "CostScore", "PresentationScore", "DesignScore",
                      "AccelerationScore", "SkidPadScore", "AutocrossScore", "EnduranceEconomyScore",
                      "TotalScore"],
    ("design", 8): ["Place", "CarNum", "Team", "DocumentPenalty", "RawScore", "LatePenalty", "Status", "Score"],
    ("design", 7): ["Place", "CarNum", "Team", "RawScore", "Penalty", "Status", "Score"],
    ("design", 5): ["Place", "CarNum", "Team", "Status", "Score"],
    ("presentation", 7): ["Place", "CarNum", "Team", "Status", "RawScore", "Penalty", "Score"],
    ("presentation", 6): ["Place", "CarNum", "Team", "RawScore", "Penalty", "Score"],
    ("presentation", 4): ["Place", "CarNum", "Team", "Score"],
    ("cost", 11): ["Place", "CarNum", "Team", "AdjustedCost", "PriceScore", "AuditCost", "ReportScore",
                   "FeasibilityContent", "CaseVisual", "Penalty", "Score"],
    ("cost", 10): ["Place", "CarNum", "Team", "AdjustedCost", "PriceScore", "CostAccuracy", "EngineeringDesign",
                   "ScenarioScore", "Penalty", "Score"],
    ("cost", 9): ["Place", "CarNum", "Team", "AdjustedCost", "PriceScore", "CostAccuracy", "EngineeringDesign",
                  "Penalty", "Score"],
    ("cost", 4): ["Place", "CarNum", "Team", "Score"],
    ("cost_legacy", 10): ["Place", "CarNum", "Team", "AdjustedCost", "PriceScore", "ReportScore",
                          "FeasibilityContent", "CaseVisual", "Penalty", "Score"],
    ("cost_legacy", 9): ["Place", "CarNum", "Team", "AdjustedCost", "PriceScore", "RealCaseScore",
                         "ReportFeasibility", "Penalty", "Score"],
    ("accel", 18): ["Place", "CarNum", "Team",
                    "Run1_Time", "Run1_Cones", "Run1_AdjTime", "Run2_Time", "Run2_Cones", "Run2_AdjTime",
                    "Run3_Time", "Run3_Cones", "Run3_AdjTime", "Run4_Time", "Run4_Cones", "Run4_AdjTime",
                    "BestTime", "Penalty", "Score"],
    ("accel", 17): ["Place", "CarNum", "Team",
                    "Run1_Time", "Run1_Cones", "Run1_AdjTime", "Run2_Time", "Run2_Cones", "Run2_AdjTime",
                    "Run3_Time", "Run3_Cones", "Run3_AdjTime", "Run4_Time", "Run4_Cones", "Run4_AdjTime",
                    "BestTime", "Score"],
    ("skid", 22): ["Place", "CarNum", "Team",
                   "D1R1_Right", "D1R1_Left", "D1R1_Cones", "D1R1_AdjTime",
                   "D1R2_Right", "D1R2_Left", "D1R2_Cones", "D1R2_AdjTime",
                   "D2R1_Right", "D2R1_Left", "D2R1_Cones", "D2R1_AdjTime",
                   "D2R2_Right", "D2R2_Left", "D2R2_Cones", "D2R2_AdjTime",
                   "BestTime", "Penalty", "Score"],
    ("skid", 21): ["Place", "CarNum", "Team",
                   "D1R1_Right", "D1R1_Left", "D1R1_Cones", "D1R1_AdjTime",
                   "D1R2_Right", "D1R2_Left", "D1R2_Cones", "D1R2_AdjTime",
                   "D2R1_Right", "D2R1_Left", "D2R1_Cones", "D2R1_AdjTime",
                   "D2R2_Right", "D2R2_Left", "D2R2_Cones", "D2R2_AdjTime",
                   "BestTime", "Score"],
    ("autocross", 22): ["Place", "CarNum", "Team",
                        "Run1_Time", "Run1_Cones", "Run1_OffCourse", "Run1_AdjTime",
                        "Run2_Time", "Run2_Cones", "Run2_OffCourse", "Run2_AdjTime",
                        "Run3_Time", "Run3_Cones", "Run3_OffCourse", "Run3_AdjTime",
                        "Run4_Time", "Run4_Cones", "Run4_OffCourse", "Run4_AdjTime",
                        "BestTime", "Penalty", "Score"],
    ("autocross", 21): ["Place", "CarNum", "Team",
                        "Run1_Time", "Run1_Cones", "Run1_OffCourse", "Run1_AdjTime",
                        "Run2_Time", "Run2_Cones", "Run2_OffCourse", "Run2_AdjTime",
                        "Run3_Time", "Run3_Cones", "Run3_OffCourse", "Run3_AdjTime",
                        "Run4_Time", "Run4_Cones", "Run4_OffCourse", "Run4_AdjTime",
                        "BestTime", "Score"],
    ("endurance", 12): ["Place", "CarNum", "Team", "Time", "Laps", "Cones", "OffCourse", "OtherPenalty",
                        "AdjTime", "TimeScore", "LapScore", "EnduranceScore"],
    ("endurance", 10): ["Place", "CarNum", "Team", "Time", "Laps", "Cones", "OffCourse", "OtherPenalty",
                        "AdjTime", "EnduranceScore"],
    ("endurance", 9): ["Place", "CarNum", "Team", "Time", "Cones", "OffCourse", "OtherPenalty", "AdjTime",
                       "EnduranceScore"],
    ("efficiency", 11): ["Place", "CarNum", "Team", "AvgLapAdjTime", "CompletedLaps", "FuelUsed_L", "CO2_kg",
                         "CO2PerLap", "FuelType", "FuelEfficiency", "Score"],
    ("efficiency", 7): ["Place", "CarNum", "Team", "FuelUsed_L", "FuelType", "AdjFuelUsed_L", "Score"],
    ("enduranceLap", 13): ["Team", "CarNum", "Lap1", "Lap2", "Lap3", "Lap4", "Lap5", "Lap6", "Lap7", "Lap8",
                           "Lap9", "Lap10", "Lap11"],
    ("team_information", 7): ["CarNum", "Team", "Country", "EngineCylinders", "Displacement_cc", "Weight_kg",
                              "Weight_lbs"],
}

# The event found in a document and the stored table it is written to.
EVENT_TABLES: dict[str, str] = {
    "overall": "overall",
    "team_information": "team_information",
    "enduranceLap": "endurance_lap",
    "accel": "accel",
    "skid": "skid",
    "autocross": "autocross",
    "endurance": "endurance",
    "efficiency": "efficiency",
    "design": "design",
    "presentation": "presentation",
    "cost": "cost",
    "cost_legacy": "cost_legacy",
}

LAP_EVENT = "enduranceLap"
MAX_STORED_LAPS = 24


def lap_columns(laps: int) -> list[str]:
    """Columns of a lap table with ``laps`` lap positions."""
    return ["Team", "CarNum"] + [f"Lap{i}" for i in range(1, laps + 1)]


# File columns of each stored table: the union of its layouts, in stored order.
TABLE_COLUMNS: dict[str, list[str]] = {
    "overall": ["Place", "CarNum", "Team", "Penalty", "CostScore", "PresentationScore", "DesignScore",
                "AccelerationScore", "SkidPadScore", "AutocrossScore", "EnduranceScore", "EfficiencyScore",
                "EnduranceEconomyScore", "TotalScore"],
    "team_information": LAYOUTS[("team_information", 7)],
    "endurance_lap": lap_columns(MAX_STORED_LAPS),
    "accel": LAYOUTS[("accel", 18)],
    "skid": LAYOUTS[("skid", 22)],
    "autocross": LAYOUTS[("autocross", 22)],
    "endurance": LAYOUTS[("endurance", 12)],
    "efficiency": ["Place", "CarNum", "Team", "AvgLapAdjTime", "CompletedLaps", "FuelUsed_L", "CO2_kg",
                   "CO2PerLap", "FuelType", "AdjFuelUsed_L", "FuelEfficiency", "Score"],
    "design": ["Place", "CarNum", "Team", "DocumentPenalty", "RawScore", "LatePenalty", "Penalty", "Status",
               "Score"],
    "presentation": LAYOUTS[("presentation", 7)],
    "cost": ["Place", "CarNum", "Team", "AdjustedCost", "PriceScore", "CostAccuracy", "EngineeringDesign",
             "ScenarioScore", "AuditCost", "ReportScore", "FeasibilityContent", "CaseVisual", "Penalty", "Score"],
    "cost_legacy": ["Place", "CarNum", "Team", "AdjustedCost", "PriceScore", "RealCaseScore",
                    "ReportFeasibility", "ReportScore", "FeasibilityContent", "CaseVisual", "Penalty", "Score"],
}

EVENT_TABLE_NAMES = [
    "overall", "team_information", "endurance_lap", "accel", "skid", "autocross",
    "endurance", "efficiency", "design", "presentation", "cost",
]


def table_schema(table: str, file_columns: list[str] | None = None) -> StructType:
    """All-text schema of a stored table plus its partition columns."""
    cols = file_columns if file_columns is not None else TABLE_COLUMNS[table]
    return StructType(
        [StructField(c, StringType(), True) for c in cols]
        + [StructField("year", LongType(), True), StructField("competition", StringType(), True)]
    )


# Declared columns of each named view, and the stored table it reads.
VIEWS: dict[str, tuple[str, list[str]]] = {
    "overall_standings": ("overall", [
        "Place", "CarNum", "Team", "Penalty", "CostScore", "PresentationScore", "DesignScore",
        "AccelerationScore", "SkidPadScore", "AutocrossScore", "EnduranceScore", "EfficiencyScore",
        "TotalScore", "year", "competition"]),
    "dynamic_events": ("overall", [
        "Place", "CarNum", "Team", "AccelerationScore", "SkidPadScore", "AutocrossScore",
        "EnduranceScore", "EfficiencyScore"]),
    "static_events": ("overall", [
        "Place", "CarNum", "Team", "CostScore", "PresentationScore", "DesignScore"]),
    "endurance_laps": ("endurance_lap", [
        "Team", "CarNum", "Lap1", "Lap2", "Lap3", "Lap4", "Lap5", "Lap6", "Lap7", "Lap8", "Lap9",
        "Lap10", "Lap11", "year", "competition"]),
    "team_profile": ("team_information", [
        "CarNum", "Team", "Country", "EngineCylinders", "Displacement_cc", "Weight_kg", "Weight_lbs",
        "year", "competition"]),
    "accel_detail": ("accel", [
        "Place", "CarNum", "Team", "Run1_Time", "Run1_Cones", "Run1_AdjTime", "Run2_Time", "Run2_Cones",
        "Run2_AdjTime", "Run3_Time", "Run3_Cones", "Run3_AdjTime", "Run4_Time", "Run4_Cones",
        "Run4_AdjTime", "BestTime", "Penalty", "Score", "year", "competition"]),
    "skid_pad_detail": ("skid", [
        "Place", "CarNum", "Team", "D1R1_Right", "D1R1_Left", "D1R1_Cones", "D1R1_AdjTime",
        "D1R2_Right", "D1R2_Left", "D1R2_Cones", "D1R2_AdjTime", "D2R1_Right", "D2R1_Left",
        "D2R1_Cones", "D2R1_AdjTime", "D2R2_Right", "D2R2_Left", "D2R2_Cones", "D2R2_AdjTime",
        "BestTime", "Penalty", "Score", "year", "competition"]),
    "autocross_detail": ("autocross", [
        "Place", "CarNum", "Team", "Run1_Time", "Run1_Cones", "Run1_OffCourse", "Run1_AdjTime",
        "Run2_Time", "Run2_Cones", "Run2_OffCourse", "Run2_AdjTime", "Run3_Time", "Run3_Cones",
        "Run3_OffCourse", "Run3_AdjTime", "Run4_Time", "Run4_Cones", "Run4_OffCourse", "Run4_AdjTime",
        "BestTime", "Penalty", "Score", "year", "competition"]),
    "endurance_detail": ("endurance", [
        "Place", "CarNum", "Team", "Time", "Laps", "Cones", "OffCourse", "OtherPenalty", "AdjTime",
        "TimeScore", "LapScore", "EnduranceScore", "year", "competition"]),
    "efficiency_detail": ("efficiency", [
        "Place", "CarNum", "Team", "AvgLapAdjTime", "CompletedLaps", "FuelUsed_L", "CO2_kg", "CO2PerLap",
        "FuelType", "FuelEfficiency", "Score", "year", "competition"]),
    "design_detail": ("design", [
        "Place", "CarNum", "Team", "DocumentPenalty", "RawScore", "LatePenalty", "Status", "Score",
        "year", "competition"]),
    "presentation_detail": ("presentation", [
        "Place", "CarNum", "Team", "Status", "RawScore", "Penalty", "Score", "year", "competition"]),
    "cost_detail": ("cost", [
        "Place", "CarNum", "Team", "AdjustedCost", "PriceScore", "CostAccuracy", "EngineeringDesign",
        "ScenarioScore", "Penalty", "Score", "year", "competition"]),
}
# Two more names for the overall standings view.
VIEWS["competition_results"] = VIEWS["overall_standings"]
VIEWS["field_summary"] = VIEWS["overall_standings"]

# Event score columns of the overall standings and each event's maximum points.
EVENT_SCORES: dict[str, float] = {
    "CostScore": 100.0,
    "PresentationScore": 75.0,
    "DesignScore": 150.0,
    "AccelerationScore": 100.0,
    "SkidPadScore": 75.0,
    "AutocrossScore": 125.0,
    "EnduranceScore": 275.0,
    "EfficiencyScore": 100.0,
}
DYNAMIC_SCORES = ["AccelerationScore", "SkidPadScore", "AutocrossScore", "EnduranceScore", "EfficiencyScore"]
STATIC_SCORES = ["CostScore", "PresentationScore", "DesignScore"]
