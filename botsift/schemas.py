"""Input table schemas and shared table and column names."""

TABLES = {
    "dataset_files": "path string, modified_at timestamp, content binary",
    "dialog_messages": (
        "dialog_id string, dataset string, pos bigint, message bigint, "
        "participant_index string, text string"
    ),
    "train_labels": (
        "dialog_id string, participant_index int, is_bot int, n_votes int, agreement double"
    ),
    "score_requests": "id string, dialog_id string, participant_index int",
    "incoming_messages": "request_no bigint, received_at timestamp, body string",
    "message_log": (
        "id string, text string, dialog_id string, participant_index int, created_at timestamp"
    ),
    "experiment_runs": (
        "run_id string, experiment_id string, experiment_name string, run_name string, "
        "status int, lifecycle_stage string, start_time timestamp, end_time timestamp, "
        "artifact_uri string, params map<string,string>, tags map<string,string>"
    ),
    "run_metrics": "run_id string, metric string, value double, logged_at timestamp, step bigint",
    "model_versions": (
        "name string, version bigint, run_id string, current_stage string, source string, "
        "created_at timestamp"
    ),
    "model_aliases": "name string, alias string, version bigint",
    "model_weights": "source string, term string, idf double, coef double",
    "tracking_files": "path string, content string",
}

# Maps each of a dataset's five tables to its file name in a bundle.
DATASET_FILES = {
    "train": "train.json",
    "test": "test.json",
    "ytrain": "ytrain.csv",
    "ytest": "ytest.csv",
    "sample_submission": "sample_submission.csv",
}
DIALOG_TABLES = ("train", "test")
CSV_TABLES = ("ytrain", "ytest", "sample_submission")

SPEAKER_KEYS = ("dialog_id", "participant_index")
DATASET_SPEAKER_KEYS = ("dataset", *SPEAKER_KEYS)

# Sort keys for a speaker's messages in a stored dialog and in the message log.
DIALOG_ORDER = ("pos", "text")
LOG_ORDER = ("created_at", "id")

PROBABILITY_COL = "is_bot_probability"

# Sentinel term for the intercept row of a model's weights. Tokenization can never produce it.
INTERCEPT = "(intercept)"

# Maps each dataset table to its row count column in reports.
ROW_COUNTS = {
    "train": "train_rows",
    "test": "test_rows",
    "ytrain": "ytrain_rows",
    "ytest": "ytest_rows",
    "sample_submission": "sample_rows",
}
