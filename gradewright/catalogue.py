"""Registry of jobs that can be run by name."""

from gradewright.plans import (
    changes,
    charts,
    cleaning,
    course_forecasts,
    courses,
    diagnostics,
    end_to_end,
    features,
    fitting,
    forecasts,
    preprocessing,
    profiling,
    saved_models,
    scaling,
    subjects,
    training,
    uploads,
    validation,
)
from gradewright.streaming.forecasts import (
    stream_latest_forecasts,
    stream_score_requests,
)
from gradewright.streaming.models import stream_model_errors, stream_ridge_refresh
from gradewright.streaming.outliers import stream_adaptive_outliers
from gradewright.streaming.records import (
    stream_clean_records,
    stream_course_statistics,
    stream_daily_quality,
)
from gradewright.streaming.retraining import stream_drift_retraining
from gradewright.streaming.uploads import stream_ingest_uploads

# Jobs that take explicit input and output paths, listed in pipeline order.
FILE_JOBS = (
    preprocessing.preprocess,
    uploads.preprocess_upload_folder,
    charts.explore,
    uploads.explore_upload_folder,
    training.train,
    uploads.train_from_upload_folder,
    forecasts.forecast,
    course_forecasts.forecast_by_course,
)

# Jobs that take (spark, data_dir).
QUERIES = (
    preprocessing.preprocess_records,
    preprocessing.export_records_csv,
    preprocessing.check_export_types,
    uploads.ingest_uploads,
    uploads.infer_upload_schemas,
    uploads.preprocess_uploads,
    uploads.explore_uploads,
    uploads.train_from_uploads,
    training.train_grade_models,
    charts.histograms,
    charts.density_curves,
    charts.density_curve_approx,
    charts.scatter_points,
    charts.scatter_grid,
    charts.box_stats,
    charts.box_fliers,
    charts.correlation_matrix,
    charts.build_chart_tables,
    forecasts.score_request_batch,
    forecasts.request_field_errors,
    forecasts.ensemble_forecasts,
    forecasts.requests_outside_fences,
    forecasts.forecast_accuracy,
    end_to_end.records_to_forecasts,
    profiling.missing_profile,
    profiling.missing_patterns,
    profiling.missingness_bias,
    profiling.duplicate_report,
    profiling.conflicting_records,
    profiling.domain_violations,
    profiling.describe_columns,
    profiling.exact_quartiles,
    profiling.quartile_fences,
    profiling.class_balance,
    profiling.estimate_distinct_counts,
    profiling.preview_numeric_columns,
    cleaning.distinct_complete_records,
    cleaning.label_coding_check,
    cleaning.repair_label,
    cleaning.filter_value_outliers,
    cleaning.outlier_report,
    cleaning.clean_records_exact,
    cleaning.cleaning_funnel,
    cleaning.rejected_records,
    cleaning.trim_until_stable,
    scaling.fit_scaler,
    scaling.standardise_any_table,
    scaling.feature_vectors,
    scaling.scaler_drift,
    changes.merge_record_changes,
    changes.refresh_clean_table,
    changes.resolve_record_versions,
    changes.refresh_scaler_after_changes,
    features.top_correlations,
    features.select_clean_features,
    features.spearman_correlations,
    features.selected_feature_fit,
    features.forward_selection,
    features.feature_ablation,
    fitting.ridge_fit,
    fitting.class_weighted_ridge,
    fitting.elastic_net_fit,
    fitting.balanced_resample,
    fitting.grade_classifier,
    validation.random_holdout_split,
    validation.repeated_holdout_by_student,
    validation.leak_free_holdout,
    validation.penalty_search,
    validation.term_backtest,
    diagnostics.coefficient_stability,
    diagnostics.variance_inflation,
    diagnostics.prediction_calibration,
    diagnostics.learning_curve,
    diagnostics.course_repair_gain,
    saved_models.store_models,
    saved_models.coefficient_summary,
    saved_models.predict_records,
    saved_models.evaluate_saved_models,
    saved_models.grade_confusion,
    saved_models.largest_residuals,
    courses.course_quality_report,
    courses.course_label_repair,
    courses.course_outlier_removal,
    courses.course_zscores,
    courses.course_top_features,
    courses.course_class_balance,
    courses.course_quartiles_approx,
    courses.course_ridge_models,
    course_forecasts.course_forecasts,
    subjects.subject_term_summary,
    subjects.subject_model_errors,
    stream_score_requests,
    stream_latest_forecasts,
    stream_ingest_uploads,
    stream_clean_records,
    stream_daily_quality,
    stream_course_statistics,
    stream_model_errors,
    stream_ridge_refresh,
    stream_adaptive_outliers,
    stream_drift_retraining,
)
