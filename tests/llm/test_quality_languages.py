"""Ordinary prose passes the quality rules in any language; lists of words do not. All texts are made up for the test."""

from __future__ import annotations

from rosterline.llm.quality_rules import judge

PROSE = {
    "russian": """Утром мы вышли из дома раньше обычного, потому что автобус до озера ходит только один раз. Дорога шла через
        старый лес, где пахло смолой и мокрой травой. Брат нёс удочки, а сестра держала корзину с хлебом, сыром и яблоками. К полудню
        ветер стих, вода стала гладкой, и над камышом поднялись две серые цапли. Домой вернулись поздно, уставшие, но очень довольные этим днём.""",
    "italian": """La mattina siamo usciti presto perché il treno per il lago passa una volta sola. Mio fratello portava le canne da
        pesca e mia sorella teneva il cesto con il pane, il formaggio e le mele. Verso mezzogiorno il vento si è calmato, l'acqua è diventata
        liscia e due aironi grigi si sono alzati sopra le canne. Siamo tornati a casa tardi, stanchi ma molto contenti della giornata.""",
    "dutch": """Wij gingen vroeg van huis, want de bus naar het meer rijdt maar een keer per dag. Mijn broer droeg de hengels en mijn
        zus hield de mand met brood, kaas en appels vast. Tegen de middag ging de wind liggen, werd het water glad en vlogen twee grijze
        reigers op boven het riet. We kwamen laat thuis, moe maar heel tevreden over deze dag aan het water.""",
    "polish": """Rano wyszliśmy z domu wcześniej niż zwykle, bo autobus nad jezioro jeździ tylko raz dziennie. Brat niósł wędki, a siostra
        trzymała koszyk z chlebem, serem i jabłkami. Koło południa wiatr ucichł, woda się wygładziła i nad trzcinami wzbiły się dwie
        szare czaple. Do domu wróciliśmy późno, zmęczeni, ale bardzo zadowoleni z tego dnia, który na długo zostanie nam w pamięci.""",
}


def kept(spark, texts):
    return {r.doc_id: r.kept for r in judge(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()}


def test_prose_of_other_languages_is_kept(spark):
    assert all(len(t.split()) > 52 for t in PROSE.values())
    assert kept(spark, PROSE) == dict.fromkeys(PROSE, True)


def test_one_word_more_does_not_turn_prose_into_a_word_list(spark):
    few = {str(n): "The " + " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n - 1)) for n in (49, 50, 51, 60, 70, 71, 200)}
    assert kept(spark, few) == {n: int(n) <= 70 for n in few}
