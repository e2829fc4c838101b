"""sprintbook: capacity planning and sprint booking as Spark jobs.

Teams (tribes) reserve people (resources) for a number of the six sprints of a quarter;
bookings record which sprints a tribe holds. The package cleans and loads quarterly plan
sheets, answers availability for every tribe and resource at once, decides booking
requests in batch or as a stream, and provides search, exports, audits and history.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
