"""labelfold: Spark DataFrame operators for labelled image collections and classifier evaluation.

The library prepares labelled data sets (scan, select, split, deduplicate, batch), cleans the
scoring calls of hosted or local classifiers, trains and scores MLlib models, and computes
classification metrics (confusion matrices, precision/recall/F1, ROC curves, AUC, average
precision), error analyses and comparisons between model versions. Every operator is a plain
function from DataFrame to DataFrame so that one lazy plan covers a whole job.
"""

__version__ = "0.1.0"
