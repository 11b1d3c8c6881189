"""Clean yearly school-attendance records and forecast each student's attendance for next year, on Spark."""
