"""DataFrame transformations for preparing and evaluating extraction models.

Throughout this package, ``examples`` has a unique ``example_id``, a ``sentence`` and the ground
truth in ``human_annotated_entities``. ``replies``, ``endpoints`` and ``results`` follow the schemas
of ``model_replies``, ``serving_endpoints`` and ``stored_baseline``, respectively.
"""
