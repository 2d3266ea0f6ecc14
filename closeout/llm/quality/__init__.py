"""Line-level document quality scoring with a linear-chain conditional random field (CRF).

``features`` extracts per-line features, ``crf`` implements the model, and ``classifier`` fits and applies it on Spark.
"""
