import pytest

from newsrank.functions.porter import stem

# Examples from the 1980 paper, plus the revised step-2 rules and short words.
CASES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "hesitanci": "hesit", "digitizer": "digit",
    "conformabli": "conform", "radicalli": "radic", "differentli": "differ", "vileli": "vile",
    "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic", "operator": "oper",
    "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous",
    "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic",
    "formative": "form", "formalize": "formal", "electriciti": "electr", "electrical": "electr",
    "hopeful": "hope", "goodness": "good", "revival": "reviv", "allowance": "allow",
    "inference": "infer", "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust",
    "defensible": "defens", "irritant": "irrit", "replacement": "replac", "adjustment": "adjust",
    "dependent": "depend", "adoption": "adopt", "homologou": "homolog", "communism": "commun",
    "activate": "activ", "angulariti": "angular", "homologous": "homolog", "effective": "effect",
    "bowdlerize": "bowdler", "probate": "probat", "rate": "rate", "cease": "ceas",
    "controll": "control", "roll": "roll", "generalization": "gener", "oscillators": "oscil",
    "james": "jame", "returns": "return", "financing": "financ", "finance": "financ",
    "diary": "diari", "banks": "bank", "markets": "market", "chiefs": "chief",
}


@pytest.mark.parametrize("word,expected", sorted(CASES.items()))
def test_paper_examples(word, expected):
    assert stem(word) == expected


def test_revised_rules():
    assert stem("possibli") == "possibl"
    assert stem("archaeologi") == "archaeolog"


def test_short_words_and_numbers_unchanged():
    assert stem("is") == "is"
    assert stem("as") == "as"
    assert stem("a") == "a"
    assert stem("2019") == "2019"
    assert stem("12345") == "12345"
