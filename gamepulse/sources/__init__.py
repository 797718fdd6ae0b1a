"""Reading the message logs and the friend list, decoding payloads, encoding the wire form, writing outputs."""
