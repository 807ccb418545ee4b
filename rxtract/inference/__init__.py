"""Text model inference on sentences. A model is any picklable function from request to reply."""
