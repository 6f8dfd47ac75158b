"""Jobs and reports: each function takes ``(spark, tables)``, the folder of input tables.

These wire the operators to the standard inputs (``image_files``, ``class_catalog``,
``scorer_responses``, ``upload_results``, ``model_versions``, ``documents``) and return a lazy
DataFrame; whole jobs also write their outputs under the shared work folder.
"""
