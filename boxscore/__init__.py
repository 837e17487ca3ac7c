"""boxscore: patient-experience survey scorecards on Spark.

Long-format survey answers are attributed to a unit, department and
service line, scored against their question's scale and given the goal
of their fiscal year, then summarised into dashboard feeds, monthly
scores, survey volumes and goal audits.  Every job is a composition of
DataFrame operations; see ``boxscore.plans`` for the runnable jobs.
"""
