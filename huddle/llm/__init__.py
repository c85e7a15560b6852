"""Operations of a training-data pipeline: each module holds one operation on documents or vectors.

Nothing else in the library imports this subpackage.
"""
