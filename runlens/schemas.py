"""Table schemas, as Spark DDL strings.

Reading with an explicit schema keeps ``day_bucket`` a string (partition
inference would turn it into a date) and makes empty folders readable.
"""

TESTRESULTS = ("testresult_id STRING, testcase_id STRING, datetime_run TIMESTAMP, "
               "har STRING, is_analyzed BOOLEAN")

STATISTICS_COLUMNS = ["testcase_id", "day_bucket", "testresult_datetime_run", "testresult_id",
                      "number_of_200", "number_of_400", "number_of_500", "runtime_milliseconds"]

STATISTICS = ("testcase_id STRING, day_bucket STRING, testresult_datetime_run TIMESTAMP, "
              "testresult_id STRING, number_of_200 INT, number_of_400 INT, number_of_500 INT, "
              "runtime_milliseconds INT")

STATISTICS_KEY = ["testcase_id", "day_bucket", "testresult_datetime_run"]

MEASURES = ["runtime_milliseconds", "number_of_200", "number_of_400", "number_of_500"]

LEGACY_STATISTICS = ("testcase_id STRING, testresult_id STRING, datetime_run TIMESTAMP, "
                     "runtime_milliseconds INT, number_of_200 INT, number_of_400 INT, "
                     "number_of_500 INT")

EXPORT_LINES = "file_name STRING, line_no BIGINT, line STRING"

EXPORT_RECORD_FIELDS = ["id", "testcaseId", "datetimeRun", "exitCode", "output",
                        "failScreenshotFilename", "har"]

LOOKUP_REQUESTS = "request_id BIGINT, testcase_id STRING, min_datetime STRING"
