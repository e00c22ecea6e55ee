"""Jobs that prepare text for training language models: filtering, de-duplication, labelling and encoding."""
